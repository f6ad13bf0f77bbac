WITH holders AS (
    SELECT client_id, region FROM auth_token WHERE NOT status GROUP BY ALL
)
SELECT sum(if(client_id IS NOT NULL, 1, 0))::BIGINT AS users_with_inactive_tokens,
       sum(if(region = 'EU', 1, 0))::BIGINT AS users_with_inactive_eu_tokens,
       sum(if(region = 'FE', 1, 0))::BIGINT AS users_with_inactive_fe_tokens,
       sum(if(region = 'NA', 1, 0))::BIGINT AS users_with_inactive_na_tokens,
       2024::BIGINT AS year, 2::BIGINT AS month, DATE '2024-02-29' AS date
FROM holders
