SELECT listing_id, coalesce(product_cost + shipping_cost, 0)::DECIMAL(19, 2) AS cogs FROM listing
