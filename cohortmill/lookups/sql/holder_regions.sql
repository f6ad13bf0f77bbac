SELECT client_id, region FROM auth_token GROUP BY ALL
