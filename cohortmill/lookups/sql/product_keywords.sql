SELECT product_id, client_id, phrase_id
FROM tracked_product LEFT JOIN tracked_keyword USING (product_id)
