SELECT token_id, client_id, region, status, created_at AS changed_at FROM auth_token
UNION ALL BY NAME
SELECT * EXCLUDE (token, received_at) FROM token_change
