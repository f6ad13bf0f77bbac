SELECT token_id, count(*) AS active_listings,
       count(*) FILTER (product_cost + shipping_cost > 0) AS costed_listings,
       costed_listings / active_listings AS cogs_adoption
FROM listing
WHERE is_active AND token_id IS NOT NULL
GROUP BY token_id
