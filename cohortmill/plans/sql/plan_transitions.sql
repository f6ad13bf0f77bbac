WITH subscriptions AS (
    SELECT *, NOT contains(plan_id, 'Free') AS is_paid
    FROM plan_subscription
    WHERE client_id IS NOT NULL AND plan_id IS NOT NULL AND started_at IS NOT NULL
), steps AS (
    SELECT client_id, plan_id AS from_plan,
           lead(plan_id) OVER (PARTITION BY client_id ORDER BY started_at, plan_id) AS to_plan
    FROM (SELECT DISTINCT client_id, started_at, plan_id FROM subscriptions)
)
SELECT from_plan, to_plan, count(*) AS moves, count(DISTINCT client_id) AS clients,
       count(*) / sum(count(*)) OVER (PARTITION BY from_plan) AS move_share
FROM steps
WHERE to_plan IS NOT NULL
GROUP BY from_plan, to_plan
