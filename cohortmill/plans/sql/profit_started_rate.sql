WITH sellers AS (
    SELECT DISTINCT client_id, purchase_month
    FROM monthly_sales
    WHERE gross_sales > 0 AND purchase_month = (SELECT max(purchase_month) FROM monthly_sales)
), paid AS (
    SELECT * FROM plan_subscription WHERE NOT contains(plan_id, 'Free')
), started AS (
    SELECT client_id FROM client_account WHERE profits_started AND client_id IS NOT NULL
), joined AS (
    SELECT s.client_id, e.client_id IS NOT NULL AS has_started
    FROM sellers s
    JOIN paid p ON p.client_id IS NOT DISTINCT FROM s.client_id
    LEFT JOIN (SELECT client_id FROM started JOIN paid USING (client_id)) e
        ON e.client_id = s.client_id
)
SELECT avg(has_started::INT) AS profit_started_rate FROM joined
