WITH tokens AS (
    SELECT token_id, if(region IN ('EU', 'FE', 'NA'), region, 'other') AS area,
           CASE status WHEN true THEN 'active' WHEN false THEN 'inactive' ELSE 'unknown' END
               AS state
    FROM auth_token
    WHERE token_id IS NOT NULL
), cells AS (
    SELECT token_id, coalesce(area, 'all') AS region, coalesce(state, 'all') AS token_state
    FROM tokens
    GROUP BY token_id, CUBE (area, state)
)
SELECT region, token_state, count(DISTINCT token_id) AS tokens, count(is_active) AS active_listings,
       count(*) FILTER (product_cost + shipping_cost > 0) AS costed_listings,
       costed_listings / nullif(active_listings, 0) AS cogs_adoption
FROM cells LEFT JOIN (FROM listing WHERE is_active) USING (token_id)
GROUP BY region, token_state
