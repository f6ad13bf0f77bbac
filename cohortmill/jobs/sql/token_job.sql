WITH snapshots (snapshot, status) AS (
    VALUES ('active', true), ('inactive', false)
), holders AS (
    SELECT status, client_id, region, 1 AS pairs, count(*) AS tokens, count(token) AS credentials
    FROM auth_token
    GROUP BY ALL
)
SELECT snapshot,
       sum(credentials)::BIGINT AS total_tokens,
       sum(pairs * if(client_id IS NOT NULL, 1, 0))::BIGINT AS total_users,
       sum(tokens * if(region = 'EU', 1, 0))::BIGINT AS eu_tokens,
       sum(pairs * if(region = 'EU', 1, 0))::BIGINT AS eu_users,
       sum(tokens * if(region = 'FE', 1, 0))::BIGINT AS fe_tokens,
       sum(pairs * if(region = 'FE', 1, 0))::BIGINT AS fe_users,
       sum(tokens * if(region = 'NA', 1, 0))::BIGINT AS na_tokens,
       sum(pairs * if(region = 'NA', 1, 0))::BIGINT AS na_users,
       2024::BIGINT AS year, 2::BIGINT AS month, DATE '2024-02-29' AS date
FROM snapshots LEFT JOIN holders USING (status)
GROUP BY snapshot
