WITH edits AS (
    SELECT DISTINCT change_id, token_id, changed_at FROM listing_change WHERE token_id IS NOT NULL
), states AS (
    SELECT token_id, changed_at AS state_since,
           CASE WHEN op = 'delete' THEN 'deleted' WHEN status THEN 'active'
                WHEN NOT status THEN 'inactive' ELSE 'unknown' END AS state
    FROM token_change
    QUALIFY row_number() OVER (PARTITION BY token_id, changed_at ORDER BY change_id DESC) = 1
), initial AS (
    SELECT token_id,
           CASE WHEN bool_or(status) THEN 'active' WHEN bool_or(NOT status) THEN 'inactive'
                ELSE 'unknown' END AS state
    FROM auth_token
    GROUP BY token_id
)
SELECT change_id, e.token_id, coalesce(s.state, i.state, 'missing') AS token_state, state_since
FROM edits e
ASOF LEFT JOIN states s ON s.token_id = e.token_id AND e.changed_at >= state_since
LEFT JOIN initial i ON i.token_id = e.token_id
