SELECT plan_id, count(*) AS subscriptions
FROM plan_subscription
WHERE NOT contains(plan_id, 'Free')
GROUP BY plan_id
