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
), weights AS (
    SELECT (SELECT count(*) FROM paid p WHERE p.client_id IS NOT DISTINCT FROM x.client_id) AS k,
           (SELECT count(*) FROM started a WHERE a.client_id = x.client_id) AS s,
           (SELECT count(*) FROM report_settings r WHERE r.client_id = x.client_id) AS n,
           (SELECT count(*) FROM notified r WHERE r.client_id = x.client_id) AS e
    FROM sellers x
), held AS (
    SELECT DISTINCT client_id, token_id
    FROM auth_token SEMI JOIN sellers USING (client_id) SEMI JOIN paid USING (client_id)
    WHERE token_id IS NOT NULL
), costs AS (
    SELECT token_id, coalesce(product_cost + shipping_cost > 0, false) AS costed
    FROM listing SEMI JOIN held USING (token_id)
    WHERE is_active
), keyword_counts AS (
    SELECT client_id, count(DISTINCT phrase_id) AS keywords
    FROM tracked_product LEFT JOIN tracked_keyword USING (product_id)
    GROUP BY client_id
)
SELECT sum(k * k * s) / nullif(sum(if(s = 0, k, k * k * s)), 0) AS profit_started_rate,
       (SELECT avg(costed::INT) FROM costs) AS cogs_adoption,
       sum(k * k * s * e) / nullif(sum(k * k * s * greatest(n, 1)), 0)
           AS summary_email_subscriptions,
       (SELECT avg(keywords) FROM keyword_counts) AS avg_keyword,
       2024::BIGINT AS year, 2::BIGINT AS month, DATE '2024-02-29' AS date
FROM weights
