WITH snapshots (snapshot, status) AS (
    VALUES ('active', true), ('inactive', false)
), changes AS (
    SELECT *, timezone('America/Los_Angeles', timezone('UTC', changed_at))::DATE AS changed_on
    FROM token_change
), days AS (
    SELECT unnest(generate_series(min(changed_on), max(changed_on), INTERVAL 1 DAY))::DATE AS date
    FROM changes
), deciding AS (
    SELECT * FROM days JOIN changes ON changed_on <= date
    QUALIFY row_number()
        OVER (PARTITION BY date, token_id ORDER BY changed_at DESC, change_id DESC) = 1
), daily AS (
    SELECT date, status, client_id, region, token
    FROM (SELECT *, unnest((SELECT list(date) FROM days)) AS date FROM auth_token)
    ANTI JOIN deciding USING (date, token_id)
    UNION ALL
    SELECT date, status, client_id, region, token FROM deciding WHERE op <> 'delete'
), holders AS (
    SELECT date, status, client_id, region, 1 AS pairs, count(*) AS tokens,
           count(token) AS credentials
    FROM daily
    GROUP BY ALL
)
SELECT snapshot, date,
       sum(credentials)::BIGINT AS total_tokens,
       sum(pairs * if(client_id IS NOT NULL, 1, 0))::BIGINT AS total_users,
       sum(tokens * if(region = 'EU', 1, 0))::BIGINT AS eu_tokens,
       sum(pairs * if(region = 'EU', 1, 0))::BIGINT AS eu_users,
       sum(tokens * if(region = 'FE', 1, 0))::BIGINT AS fe_tokens,
       sum(pairs * if(region = 'FE', 1, 0))::BIGINT AS fe_users,
       sum(tokens * if(region = 'NA', 1, 0))::BIGINT AS na_tokens,
       sum(pairs * if(region = 'NA', 1, 0))::BIGINT AS na_users
FROM (SELECT *, unnest((SELECT list(date) FROM days)) AS date FROM snapshots)
LEFT JOIN holders USING (date, status)
GROUP BY snapshot, date
