SELECT sum(if(token IS NOT NULL, 1, 0))::BIGINT AS total_inactive_mws_tokens,
       sum(if(region = 'EU', 1, 0))::BIGINT AS inactive_eu_tokens,
       sum(if(region = 'FE', 1, 0))::BIGINT AS inactive_fe_tokens,
       sum(if(region = 'NA', 1, 0))::BIGINT AS inactive_na_tokens
FROM auth_token
WHERE NOT status
