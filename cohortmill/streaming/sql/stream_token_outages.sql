WITH changes AS (
    SELECT DISTINCT *, coalesce(NOT status AND op <> 'delete', false) AS down FROM token_change
), numbered AS (
    SELECT *, count(*) FILTER (NOT down) OVER (
               PARTITION BY token_id ORDER BY changed_at, change_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS number
    FROM changes
)
SELECT token_id, min(changed_at) FILTER (down) AS down_at,
       max(changed_at) FILTER (NOT down) AS ended_at,
       coalesce(
           max(CASE WHEN op = 'delete' THEN 'deleted' WHEN status THEN 'restored'
                    ELSE 'unknown' END)
               FILTER (NOT down),
           'open'
       ) AS outcome
FROM numbered
GROUP BY token_id, number
HAVING coalesce(ended_at, (SELECT max(changed_at) FROM changes)) >= down_at + INTERVAL 72 HOUR
