SELECT token_id, asin,
       coalesce(product_cost::DECIMAL(19, 2) + shipping_cost, 0)::DECIMAL(19, 2) AS cogs
FROM listing
WHERE is_active
