WITH subscriptions AS (
    SELECT *, NOT contains(plan_id, 'Free') AS is_paid
    FROM plan_subscription
    WHERE client_id IS NOT NULL AND plan_id IS NOT NULL AND started_at IS NOT NULL
), firsts AS (
    SELECT min(started_at) FILTER (NOT is_paid) AS free_at,
           min(started_at) FILTER (is_paid) AS paid_at,
           (epoch_us(paid_at) - epoch_us(free_at)) / 86400000000 AS wait
    FROM subscriptions
    GROUP BY client_id
)
SELECT date_trunc('month', free_at)::DATE AS cohort_month, count(*) AS clients,
       count(wait) AS converted, count(*) FILTER (wait <= 30) AS converted_30d,
       count(*) FILTER (wait <= 90) AS converted_90d, count(wait) / count(*) AS conversion_rate,
       avg(wait) AS mean_days
FROM firsts
WHERE free_at < coalesce(paid_at, 'infinity')
GROUP BY cohort_month
