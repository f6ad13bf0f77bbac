WITH sellers AS (
    SELECT DISTINCT client_id, purchase_month
    FROM monthly_sales
    WHERE gross_sales > 0 AND purchase_month = (SELECT max(purchase_month) FROM monthly_sales)
), paid AS (
    SELECT * FROM plan_subscription WHERE NOT contains(plan_id, 'Free')
), started AS (
    SELECT client_id FROM client_account WHERE profits_started AND client_id IS NOT NULL
), notified AS (
    SELECT client_id
    FROM report_settings
    WHERE daily::BIGINT + weekly + monthly IS DISTINCT FROM 0 AND client_id IS NOT NULL
), costed AS (
    SELECT client_id
    FROM auth_token JOIN listing USING (token_id)
    WHERE is_active AND product_cost + shipping_cost > 0
),
s1 AS (SELECT DISTINCT client_id FROM client_account WHERE client_id IS NOT NULL),
s2 AS (FROM s1 SEMI JOIN paid USING (client_id)),
s3 AS (FROM s2 SEMI JOIN (FROM auth_token WHERE status) USING (client_id)),
s4 AS (FROM s3 SEMI JOIN sellers USING (client_id)),
s5 AS (FROM s4 SEMI JOIN started USING (client_id)),
s6 AS (FROM s5 SEMI JOIN costed USING (client_id)),
s7 AS (FROM s6 SEMI JOIN notified USING (client_id)),
stages (stage_no, stage, clients) AS (
    SELECT 1, 'account', count(*) FROM s1
    UNION ALL SELECT 2, 'paid', count(*) FROM s2
    UNION ALL SELECT 3, 'connected', count(*) FROM s3
    UNION ALL SELECT 4, 'selling', count(*) FROM s4
    UNION ALL SELECT 5, 'started', count(*) FROM s5
    UNION ALL SELECT 6, 'costed', count(*) FROM s6
    UNION ALL SELECT 7, 'notified', count(*) FROM s7
)
SELECT *, clients / nullif(lag(clients) OVER (ORDER BY stage_no), 0) AS share_of_previous
FROM stages
