WITH deciding AS (
    SELECT * FROM token_change
    QUALIFY row_number() OVER (PARTITION BY token_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT token_id, client_id, token, region, status, changed_at FROM deciding WHERE op <> 'delete'
UNION ALL
SELECT token_id, client_id, token, region, status, NULL
FROM auth_token ANTI JOIN deciding USING (token_id)
