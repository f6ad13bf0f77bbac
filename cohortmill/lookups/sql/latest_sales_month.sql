SELECT max(purchase_month) AS purchase_month FROM monthly_sales
