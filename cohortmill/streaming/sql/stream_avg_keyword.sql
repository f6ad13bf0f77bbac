WITH keyword_counts AS (
    SELECT client_id, count(DISTINCT phrase_id) AS keywords
    FROM tracked_product LEFT JOIN tracked_keyword USING (product_id)
    GROUP BY client_id
)
SELECT count(*) AS clients, coalesce(sum(keywords), 0)::BIGINT AS total_keywords,
       avg(keywords) AS avg_keyword
FROM keyword_counts
