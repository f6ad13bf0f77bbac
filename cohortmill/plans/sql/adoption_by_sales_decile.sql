WITH started AS (
    SELECT client_id FROM client_account WHERE profits_started AND client_id IS NOT NULL
), amounts AS (
    SELECT client_id, sum(gross_sales)::DECIMAL(28, 2) AS amount
    FROM monthly_sales
    WHERE gross_sales > 0 AND client_id IS NOT NULL
      AND purchase_month = (SELECT max(purchase_month) FROM monthly_sales)
    GROUP BY client_id
), ranked AS (
    SELECT amount, client_id IN (FROM started) AS has_started,
           10 * (row_number() OVER (ORDER BY amount DESC, client_id) - 1) // count(*) OVER ()
               AS tenth
    FROM amounts
)
SELECT (tenth + 1)::INT AS decile, count(*) AS sellers, min(amount) AS min_sales,
       max(amount) AS max_sales, sum(amount) AS total_sales,
       sum(amount)::DOUBLE / (SELECT sum(amount) FROM amounts) AS sales_share,
       avg(has_started::INT) AS started_rate
FROM ranked
GROUP BY tenth
