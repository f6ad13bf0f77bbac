SELECT listing_id, token_id
FROM listing
WHERE is_active AND token_id IS NOT NULL AND product_cost + shipping_cost > 0
