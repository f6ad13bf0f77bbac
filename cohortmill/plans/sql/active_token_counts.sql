SELECT sum(if(token IS NOT NULL, 1, 0))::BIGINT AS total_active_mws_tokens,
       sum(if(region = 'EU', 1, 0))::BIGINT AS active_eu_tokens,
       sum(if(region = 'FE', 1, 0))::BIGINT AS active_fe_tokens,
       sum(if(region = 'NA', 1, 0))::BIGINT AS active_na_tokens
FROM auth_token
WHERE status
