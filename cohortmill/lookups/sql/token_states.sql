SELECT token_id,
       CASE status WHEN true THEN 'active' WHEN false THEN 'inactive' ELSE 'unknown' END
           AS token_state
FROM auth_token
