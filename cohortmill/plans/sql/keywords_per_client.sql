SELECT client_id, count(DISTINCT product_id) AS products, count(DISTINCT phrase_id) AS keywords
FROM tracked_product LEFT JOIN tracked_keyword USING (product_id)
GROUP BY client_id
