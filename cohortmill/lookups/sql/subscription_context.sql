SELECT p.client_id, plan_id, token_id, profits_started
FROM plan_subscription p
LEFT JOIN auth_token t ON t.client_id = p.client_id
LEFT JOIN client_account a ON a.client_id = p.client_id
