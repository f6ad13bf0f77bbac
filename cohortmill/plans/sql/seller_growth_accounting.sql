WITH dated AS (
    SELECT client_id, date_trunc('month', purchase_month)::DATE AS purchase_month, gross_sales
    FROM monthly_sales
    WHERE client_id IS NOT NULL AND purchase_month IS NOT NULL
), months AS (
    SELECT unnest(generate_series(min(purchase_month), max(purchase_month),
               INTERVAL 1 MONTH))::DATE AS m
    FROM dated
), selling AS (
    SELECT DISTINCT client_id, purchase_month FROM dated WHERE gross_sales > 0
), moves AS (
    SELECT purchase_month, lag(purchase_month) OVER own AS sold_before,
           lead(purchase_month) OVER own AS sells_again
    FROM selling
    WINDOW own AS (PARTITION BY client_id ORDER BY purchase_month)
)
SELECT m AS purchase_month,
       (SELECT count(*) FROM moves WHERE purchase_month = m) AS sellers,
       (SELECT count(*) FROM moves WHERE purchase_month = m AND sold_before IS NULL) AS new_sellers,
       (SELECT count(*) FROM moves
        WHERE purchase_month = m AND sold_before = m - INTERVAL 1 MONTH) AS retained,
       (SELECT count(*) FROM moves
        WHERE purchase_month = m AND sold_before < m - INTERVAL 1 MONTH) AS returned,
       (SELECT count(*) FROM moves
        WHERE purchase_month = m - INTERVAL 1 MONTH AND sells_again IS DISTINCT FROM m) AS lost
FROM months
