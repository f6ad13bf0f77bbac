WITH sellers AS (
    SELECT DISTINCT client_id, purchase_month
    FROM monthly_sales
    WHERE gross_sales > 0 AND purchase_month = (SELECT max(purchase_month) FROM monthly_sales)
)
SELECT * FROM sellers JOIN plan_subscription USING (client_id)
