WITH RECURSIVE links AS (
    SELECT DISTINCT a.client_id, b.client_id AS neighbour
    FROM auth_token a JOIN auth_token b USING (token)
    WHERE token <> '' AND a.client_id <> b.client_id
), reach (origin, client_id) AS (
    SELECT client_id, client_id FROM auth_token WHERE client_id IS NOT NULL
    UNION
    SELECT origin, neighbour FROM reach JOIN links USING (client_id)
)
SELECT origin AS client_id, min(client_id) AS group_id, count(*) AS group_size
FROM reach
GROUP BY origin
