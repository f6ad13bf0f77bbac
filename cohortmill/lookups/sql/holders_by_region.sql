SELECT sum(if(region = 'EU', 1, 0))::BIGINT AS eu_users,
       sum(if(region = 'FE', 1, 0))::BIGINT AS fe_users,
       sum(if(region = 'NA', 1, 0))::BIGINT AS na_users
FROM (SELECT client_id, region FROM auth_token GROUP BY ALL)
