WITH subscriptions AS (
    SELECT *, NOT contains(plan_id, 'Free') AS is_paid
    FROM plan_subscription
    WHERE client_id IS NOT NULL AND plan_id IS NOT NULL AND started_at IS NOT NULL
), terms AS (
    SELECT client_id, plan_id, started_at, coalesce(ended_at, 'infinity') AS ended_at
    FROM subscriptions
    WHERE is_paid AND (ended_at IS NULL OR ended_at > started_at)
), starts AS (
    SELECT DISTINCT client_id, started_at AS period_start
    FROM terms t
    WHERE NOT EXISTS (
        FROM terms earlier
        WHERE earlier.client_id = t.client_id
          AND earlier.started_at < t.started_at AND earlier.ended_at >= t.started_at
    )
)
SELECT t.client_id, period_start, nullif(max(ended_at), 'infinity') AS period_end,
       count(*) AS subscriptions, count(DISTINCT plan_id) AS plans
FROM terms t ASOF JOIN starts s ON s.client_id = t.client_id AND t.started_at >= period_start
GROUP BY ALL
