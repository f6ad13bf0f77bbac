WITH deliveries AS (
    SELECT 'token_change' AS feed, change_id, changed_at, received_at FROM token_change
    UNION ALL SELECT 'listing_change', change_id, changed_at, received_at FROM listing_change
), changes AS (
    SELECT feed, row_number() OVER (PARTITION BY feed, change_id) = 1 AS is_first,
           timezone('America/Los_Angeles', timezone('UTC', changed_at))::DATE AS date,
           timezone('America/Los_Angeles', timezone('UTC', received_at))::DATE AS received_on,
           (epoch_us(received_at) - epoch_us(changed_at)) / 1000000 AS delay
    FROM deliveries
)
SELECT feed, date, count(*) FILTER (is_first) AS changes,
       count(*) FILTER (NOT is_first) AS redeliveries,
       count(*) FILTER (is_first AND received_on > date) AS after_closing,
       avg(delay) FILTER (is_first) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM changes
GROUP BY ALL
