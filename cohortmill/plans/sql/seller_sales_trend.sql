WITH dated AS (
    SELECT client_id, date_trunc('month', purchase_month)::DATE AS purchase_month, gross_sales
    FROM monthly_sales
    WHERE client_id IS NOT NULL AND purchase_month IS NOT NULL
), months AS (
    SELECT client_id,
           unnest(generate_series(min(purchase_month), max(purchase_month), INTERVAL 1 MONTH))::DATE
               AS purchase_month
    FROM dated
    GROUP BY client_id
), series AS (
    SELECT client_id, purchase_month, coalesce(sum(gross_sales), 0)::DECIMAL(28, 2) AS net_sales
    FROM months LEFT JOIN dated USING (client_id, purchase_month)
    GROUP BY ALL
), steps AS (
    SELECT *, lag(net_sales) OVER own AS previous,
           count(*) FILTER (net_sales <= 0) OVER own AS breaks,
           sum(net_sales) OVER (own ROWS 2 PRECEDING) AS trailing_sales
    FROM series
    WINDOW own AS (PARTITION BY client_id ORDER BY purchase_month)
)
SELECT client_id, purchase_month, net_sales,
       if(previous > 0, (net_sales - previous)::DOUBLE / previous, NULL) AS growth, trailing_sales,
       (count(*) FILTER (net_sales > 0)
            OVER (PARTITION BY client_id, breaks ORDER BY purchase_month))::INT AS streak
FROM steps
