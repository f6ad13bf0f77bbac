WITH sellers AS (
    SELECT DISTINCT client_id, purchase_month
    FROM monthly_sales
    WHERE gross_sales > 0 AND purchase_month = (SELECT max(purchase_month) FROM monthly_sales)
), paid AS (
    SELECT * FROM plan_subscription WHERE NOT contains(plan_id, 'Free')
), started AS (
    SELECT client_id FROM client_account WHERE profits_started AND client_id IS NOT NULL
), totals AS (
    SELECT client_id, true AS present, daily::BIGINT + weekly + monthly AS total
    FROM report_settings
)
SELECT client_id, count(present) AS settings_rows,
       count(present) FILTER (total IS DISTINCT FROM 0) > 0 AS notification_on,
       count(present) > count(total) AND count(*) FILTER (total <> 0) = 0 AS on_by_null
FROM sellers
SEMI JOIN paid USING (client_id)
SEMI JOIN started USING (client_id)
LEFT JOIN totals USING (client_id)
GROUP BY client_id
