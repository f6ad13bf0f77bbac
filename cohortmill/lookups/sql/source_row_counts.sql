SELECT (SELECT count(*) FROM client_account) AS client_account,
       (SELECT count(*) FROM plan_subscription) AS plan_subscription,
       (SELECT count(*) FROM auth_token) AS auth_token,
       (SELECT count(*) FROM report_settings) AS report_settings,
       (SELECT count(*) FROM tracked_product) AS tracked_product,
       (SELECT count(*) FROM tracked_keyword) AS tracked_keyword,
       (SELECT count(*) FROM monthly_sales) AS monthly_sales,
       (SELECT count(*) FROM listing) AS listing
