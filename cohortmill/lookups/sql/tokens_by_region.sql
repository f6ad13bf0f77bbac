SELECT sum(if(region = 'EU', 1, 0))::BIGINT AS eu_tokens,
       sum(if(region = 'FE', 1, 0))::BIGINT AS fe_tokens,
       sum(if(region = 'NA', 1, 0))::BIGINT AS na_tokens
FROM auth_token
