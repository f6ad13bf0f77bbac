SELECT listing_id, token_id, shipping_cost FROM listing WHERE product_cost IS NULL
