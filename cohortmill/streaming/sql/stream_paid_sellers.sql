WITH paid AS (
    SELECT * FROM plan_subscription WHERE NOT contains(plan_id, 'Free')
), started AS (
    SELECT client_id FROM client_account WHERE profits_started AND client_id IS NOT NULL
)
SELECT client_id, purchase_month, count(*) AS positive_rows,
       sum(gross_sales)::DECIMAL(28, 2) AS positive_sales,
       client_id IN (FROM started) AS profits_started
FROM monthly_sales SEMI JOIN paid USING (client_id)
WHERE gross_sales > 0 AND purchase_month = (SELECT max(purchase_month) FROM monthly_sales)
GROUP BY client_id, purchase_month
