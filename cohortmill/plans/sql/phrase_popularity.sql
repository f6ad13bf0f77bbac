WITH texts AS (
    SELECT DISTINCT phrase_id,
           trim(regexp_replace(lower(phrase), '[ \t\r\n\x{a0}]+', ' ', 'g'), ' ') AS words
    FROM search_phrase
    WHERE phrase_id IS NOT NULL AND words <> ''
)
SELECT words AS phrase, (SELECT count(*) FROM texts same WHERE same.words = t.words) AS phrase_ids,
       count(DISTINCT product_id) AS products, count(DISTINCT client_id) AS clients,
       rank() OVER (ORDER BY count(DISTINCT client_id) DESC) AS place
FROM texts t JOIN tracked_keyword USING (phrase_id) JOIN tracked_product USING (product_id)
GROUP BY words
