SELECT client_id, profits_started, plan_id
FROM client_account JOIN plan_subscription USING (client_id)
WHERE profits_started AND NOT contains(plan_id, 'Free')
