WITH keyword_counts AS (
    SELECT client_id, count(DISTINCT phrase_id) AS keywords
    FROM tracked_product LEFT JOIN tracked_keyword USING (product_id)
    GROUP BY client_id
)
SELECT avg(keywords) AS avg_keyword,
       2024::BIGINT AS year, 2::BIGINT AS month, DATE '2024-02-29' AS date
FROM keyword_counts
