WITH sales AS (
    SELECT client_id, gross_sales, date_trunc('month', purchase_month)::DATE AS m,
           coalesce(loaded_at >= m + INTERVAL 1 MONTH + INTERVAL 1 DAY, false) AS late
    FROM monthly_sales
    WHERE purchase_month IS NOT NULL
)
SELECT m AS purchase_month, count(*) AS row_count, count(*) FILTER (late) AS late_rows,
       count(DISTINCT client_id) FILTER (gross_sales > 0 AND NOT late) AS sellers_on_time,
       count(DISTINCT client_id) FILTER (gross_sales > 0) AS sellers_final,
       coalesce(sum(gross_sales) FILTER (NOT late), 0)::DECIMAL(28, 2) AS sales_on_time,
       coalesce(sum(gross_sales), 0)::DECIMAL(28, 2) AS sales_final
FROM sales
GROUP BY m
