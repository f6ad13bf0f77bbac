SELECT client_id, signed_up_at, plan_id, started_at
FROM (SELECT client_id, min(signed_up_at) AS signed_up_at FROM client_account GROUP BY client_id)
LEFT JOIN plan_subscription USING (client_id)
WHERE NOT contains(plan_id, 'Free')
