SELECT *
FROM plan_subscription
WHERE started_at <= DATE '2024-03-01' AND (ended_at IS NULL OR ended_at > DATE '2024-03-01')
