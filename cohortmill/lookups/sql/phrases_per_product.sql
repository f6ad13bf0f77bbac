SELECT product_id, count(DISTINCT phrase_id) AS phrases FROM tracked_keyword GROUP BY product_id
