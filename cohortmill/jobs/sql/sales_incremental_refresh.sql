SELECT purchase_month, client_id, count(*) AS row_count,
       coalesce(sum(gross_sales), 0)::DECIMAL(28, 2) AS net_sales,
       count(*) FILTER (gross_sales > 0) > 0 AS seller
FROM monthly_sales
WHERE purchase_month IS NOT NULL
GROUP BY ALL
