SELECT *
FROM monthly_sales
ORDER BY gross_sales DESC NULLS LAST, client_id NULLS FIRST, purchase_month NULLS FIRST,
         loaded_at NULLS FIRST
LIMIT 5
