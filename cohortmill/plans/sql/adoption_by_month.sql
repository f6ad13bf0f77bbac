WITH sellers AS (
    SELECT DISTINCT client_id, purchase_month FROM monthly_sales WHERE gross_sales > 0
), paid AS (
    SELECT * FROM plan_subscription WHERE NOT contains(plan_id, 'Free')
), started AS (
    SELECT client_id FROM client_account WHERE profits_started AND client_id IS NOT NULL
), joined AS (
    SELECT s.*, e.client_id IS NOT NULL AS has_started
    FROM sellers s
    JOIN paid p ON p.client_id IS NOT DISTINCT FROM s.client_id
    LEFT JOIN (SELECT client_id FROM started JOIN paid USING (client_id)) e
        ON e.client_id = s.client_id
), costs AS (
    SELECT purchase_month, coalesce(product_cost + shipping_cost > 0, false) AS costed
    FROM (
        SELECT DISTINCT purchase_month, token_id
        FROM sellers SEMI JOIN paid USING (client_id) JOIN auth_token USING (client_id)
    )
    JOIN listing USING (token_id)
    WHERE is_active
)
SELECT m AS purchase_month,
       (SELECT count(*) FROM sellers WHERE purchase_month = m) AS sellers,
       (SELECT count(DISTINCT [client_id]) FROM joined WHERE purchase_month = m) AS paid_sellers,
       (SELECT avg(has_started::INT) FROM joined WHERE purchase_month = m) AS profit_started_rate,
       (SELECT avg(costed::INT) FROM costs WHERE purchase_month = m) AS cogs_adoption
FROM (SELECT DISTINCT purchase_month AS m FROM monthly_sales WHERE purchase_month IS NOT NULL)
