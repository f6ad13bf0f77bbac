SELECT client_id, count(DISTINCT [region]) AS regions FROM auth_token GROUP BY client_id
