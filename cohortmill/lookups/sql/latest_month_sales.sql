SELECT * FROM monthly_sales QUALIFY purchase_month = max(purchase_month) OVER ()
