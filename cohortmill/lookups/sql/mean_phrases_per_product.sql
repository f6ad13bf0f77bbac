SELECT avg(phrases) AS mean_phrases
FROM (SELECT count(DISTINCT phrase_id) AS phrases FROM tracked_keyword GROUP BY product_id)
