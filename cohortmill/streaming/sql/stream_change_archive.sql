SELECT timezone('America/Los_Angeles', timezone('UTC', changed_at))::DATE AS date, op,
       count(*) AS changes, count(DISTINCT listing_id) AS listings,
       count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_changes
FROM (SELECT DISTINCT * FROM listing_change)
GROUP BY ALL
