WITH paid AS (
    SELECT * FROM plan_subscription WHERE NOT contains(plan_id, 'Free')
), candidates AS (
    SELECT purchase_month, client_id, sum(gross_sales)::DECIMAL(28, 2) AS net_sales
    FROM monthly_sales ANTI JOIN paid USING (client_id)
    WHERE client_id IS NOT NULL AND purchase_month IS NOT NULL
    GROUP BY ALL
    HAVING net_sales > 0
)
SELECT purchase_month,
       (row_number() OVER (PARTITION BY purchase_month ORDER BY net_sales DESC, client_id))::INT
           AS place,
       client_id, net_sales,
       net_sales::DOUBLE / sum(net_sales) OVER (PARTITION BY purchase_month) AS sales_share
FROM candidates
QUALIFY place <= 20
