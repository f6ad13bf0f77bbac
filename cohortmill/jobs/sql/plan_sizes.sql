SELECT plan_id, NOT contains(plan_id, 'Free') AS paid, count(*) AS subscriptions,
       count(*) - count(ended_at) AS running
FROM plan_subscription
GROUP BY plan_id
