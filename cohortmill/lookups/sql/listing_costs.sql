SELECT listing_id, product_cost AS goods, shipping_cost AS freight,
       (product_cost + shipping_cost)::DECIMAL(19, 2) AS landed
FROM listing
