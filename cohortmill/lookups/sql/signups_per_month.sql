SELECT year(signed_up_at) AS year, month(signed_up_at) AS month, count(*) AS signups
FROM client_account
GROUP BY ALL
