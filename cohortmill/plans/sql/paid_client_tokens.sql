WITH paid AS (
    SELECT * FROM plan_subscription WHERE NOT contains(plan_id, 'Free')
)
SELECT client_id, token_id
FROM paid JOIN auth_token USING (client_id) LEFT JOIN client_account USING (client_id)
WHERE token_id IS NOT NULL
