WITH instants AS (
    SELECT token_id, changed_at, op = 'delete' AS absent, client_id, region, status,
           if(absent, [], [client_id::VARCHAR, region, status::VARCHAR]) AS state
    FROM token_change
    QUALIFY row_number() OVER (PARTITION BY token_id, changed_at ORDER BY change_id DESC) = 1
), starts AS (
    SELECT * FROM instants
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY token_id ORDER BY changed_at)
)
SELECT token_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY token_id ORDER BY changed_at) AS valid_to,
       client_id, region, status, valid_to IS NULL AS is_current
FROM starts
QUALIFY NOT absent
