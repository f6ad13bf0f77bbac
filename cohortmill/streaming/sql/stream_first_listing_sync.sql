SELECT t.change_id, t.token_id, t.changed_at AS connected_at,
       count(DISTINCT listing_id) AS listings, min(l.changed_at) AS first_listing_at
FROM (FROM token_change WHERE op = 'insert') t
LEFT JOIN (FROM listing_change WHERE op = 'insert') l
    ON l.token_id = t.token_id
   AND l.changed_at BETWEEN t.changed_at AND t.changed_at + INTERVAL 24 HOUR
GROUP BY ALL
