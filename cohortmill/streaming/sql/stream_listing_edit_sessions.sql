WITH changes AS (
    SELECT *, changed_at > lag(changed_at) OVER own + INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT * FROM listing_change WHERE token_id IS NOT NULL)
    WINDOW own AS (PARTITION BY token_id ORDER BY changed_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY token_id ORDER BY changed_at) AS number
    FROM changes
)
SELECT token_id, min(changed_at) AS session_start, max(changed_at) AS session_end,
       count(*) AS changes, count(*) FILTER (product_cost + shipping_cost > 0) AS costed_changes
FROM numbered
GROUP BY token_id, number
