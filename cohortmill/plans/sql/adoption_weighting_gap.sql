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
), joined AS (
    SELECT s.client_id, e.client_id IS NOT NULL AS has_started
    FROM sellers s
    JOIN paid p ON p.client_id IS NOT DISTINCT FROM s.client_id
    LEFT JOIN (SELECT client_id FROM started JOIN paid USING (client_id)) e
        ON e.client_id = s.client_id
), emails AS (
    SELECT r.client_id IS NOT NULL AND daily::BIGINT + weekly + monthly IS DISTINCT FROM 0 AS is_on
    FROM joined j LEFT JOIN report_settings r ON r.client_id = j.client_id
    WHERE has_started
), held AS (
    SELECT DISTINCT client_id, token_id
    FROM auth_token SEMI JOIN sellers USING (client_id) SEMI JOIN paid USING (client_id)
    WHERE token_id IS NOT NULL
), costs AS (
    SELECT token_id, coalesce(product_cost + shipping_cost > 0, false) AS costed
    FROM listing SEMI JOIN held USING (token_id)
    WHERE is_active
), clients AS (
    SELECT DISTINCT client_id, has_started, client_id IN (FROM notified) AS is_on
    FROM joined
    WHERE client_id IS NOT NULL
), own_shares AS (
    SELECT avg(costed::INT) AS own_share FROM held JOIN costs USING (token_id) GROUP BY client_id
)
SELECT 'profit_started_rate' AS metric,
       (SELECT avg(has_started::INT) FROM joined) AS published,
       (SELECT avg(has_started::INT) FROM clients) AS per_client
UNION ALL
SELECT 'summary_email_subscriptions',
       (SELECT avg(is_on::INT) FROM emails),
       (SELECT avg(is_on::INT) FROM clients WHERE has_started)
UNION ALL
SELECT 'cogs_adoption',
       (SELECT avg(costed::INT) FROM costs),
       (SELECT avg(own_share) FROM own_shares)
