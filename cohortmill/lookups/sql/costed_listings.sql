SELECT listing_id, (product_cost + shipping_cost)::DECIMAL(19, 2) AS cogs
FROM listing WHERE cogs > 0
