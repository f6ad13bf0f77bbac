SELECT signed_up_at::DATE AS date, count(*) AS signups FROM client_account GROUP BY ALL
