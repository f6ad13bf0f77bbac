SELECT (SELECT count(*) FROM listing) AS listings, (SELECT count(*) FROM auth_token) AS tokens
