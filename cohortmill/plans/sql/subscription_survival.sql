WITH subscriptions AS (
    SELECT *, NOT contains(plan_id, 'Free') AS is_paid
    FROM plan_subscription
    WHERE client_id IS NOT NULL AND plan_id IS NOT NULL AND started_at IS NOT NULL
), started AS (
    SELECT client_id FROM client_account WHERE profits_started AND client_id IS NOT NULL
), spells AS (
    SELECT client_id IN (FROM started) AS profits_started, ended_at,
           ((epoch_us(coalesce(
                ended_at, (SELECT max(greatest(started_at, ended_at)) FROM plan_subscription)
            )) - epoch_us(started_at)) // 86400000000)::INT AS days
    FROM (SELECT DISTINCT * FROM subscriptions)
    WHERE is_paid AND (ended_at IS NULL OR ended_at >= started_at)
), lengths AS (
    SELECT profits_started, days,
           (sum(count(*)) OVER (PARTITION BY profits_started ORDER BY days DESC))::BIGINT
               AS at_risk,
           count(ended_at) AS ended, count(*) - count(ended_at) AS censored
    FROM spells
    GROUP BY profits_started, days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY profits_started ORDER BY days) AS survival
FROM lengths
