SELECT client_id, purchase_month, gross_sales::DOUBLE AS amount,
       (gross_sales * 100)::BIGINT AS cents
FROM monthly_sales
