SELECT token_id, region, count(active) AS listings, avg(active) AS active_share,
       count(active) > 0 AS has_listings
FROM (SELECT DISTINCT token_id, region FROM auth_token WHERE status)
LEFT JOIN (SELECT token_id, if(is_active, 1, 0) AS active FROM listing) USING (token_id)
WHERE token_id IS NOT NULL AND region IN ('EU', 'FE', 'NA')
GROUP BY token_id, region
