SELECT sum(if(token IS NULL, 0, 1))::BIGINT AS credentials FROM auth_token
