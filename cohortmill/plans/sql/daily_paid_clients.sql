WITH subscriptions AS (
    SELECT *, NOT contains(plan_id, 'Free') AS is_paid
    FROM plan_subscription
    WHERE client_id IS NOT NULL AND plan_id IS NOT NULL AND started_at IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(started_at)::DATE, max(started_at)::DATE, INTERVAL 1 DAY))
               AS t
    FROM subscriptions
    WHERE is_paid
)
SELECT t::DATE AS date,
       count(client_id) FILTER (ended_at IS NULL OR ended_at > t) AS subscriptions,
       count(DISTINCT client_id) FILTER (ended_at IS NULL OR ended_at > t) AS paid_clients,
       count(DISTINCT client_id) AS ever_paid_clients
FROM days LEFT JOIN (FROM subscriptions WHERE is_paid) ON started_at <= t
GROUP BY t
