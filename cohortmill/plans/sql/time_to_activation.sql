WITH signups AS (
    SELECT client_id, min(signed_up_at) AS signed_up_at, unnest(['token', 'product']) AS milestone
    FROM client_account
    WHERE client_id IS NOT NULL AND signed_up_at IS NOT NULL
    GROUP BY client_id
), reached AS (
    SELECT client_id, 'token' AS milestone, created_at FROM auth_token
    UNION ALL SELECT client_id, 'product', created_at FROM tracked_product
), waits AS (
    SELECT client_id, milestone, date_trunc('month', signed_up_at)::DATE AS signup_month,
           min(epoch_us(created_at) - epoch_us(signed_up_at)) FILTER (created_at >= signed_up_at)
               // 1000000 AS wait
    FROM signups LEFT JOIN reached USING (client_id, milestone)
    GROUP BY client_id, milestone, signup_month
), cohorts AS (
    SELECT signup_month, milestone, count(*) AS clients, count(wait) AS reached,
           list(wait ORDER BY wait NULLS LAST) AS ascending
    FROM waits
    GROUP BY ALL
)
SELECT signup_month, milestone, clients, reached,
       ascending[(reached + 1) // 2] AS median_seconds,
       ascending[(9 * reached + 9) // 10] AS p90_seconds
FROM cohorts
