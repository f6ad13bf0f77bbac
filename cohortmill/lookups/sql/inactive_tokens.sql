SELECT region, status, client_id, token_id, created_at FROM auth_token WHERE NOT status
