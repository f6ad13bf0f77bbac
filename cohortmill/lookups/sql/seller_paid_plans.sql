WITH sellers AS (
    SELECT DISTINCT client_id, purchase_month
    FROM monthly_sales
    WHERE gross_sales > 0 AND purchase_month = (SELECT max(purchase_month) FROM monthly_sales)
), paid AS (
    SELECT * FROM plan_subscription WHERE NOT contains(plan_id, 'Free')
)
SELECT s.*, plan_id FROM sellers s LEFT JOIN paid p ON p.client_id IS NOT DISTINCT FROM s.client_id
