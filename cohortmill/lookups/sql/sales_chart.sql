SELECT purchase_month, sum(gross_sales)::DOUBLE AS net_sales, count(*) AS row_count
FROM monthly_sales
GROUP BY purchase_month
