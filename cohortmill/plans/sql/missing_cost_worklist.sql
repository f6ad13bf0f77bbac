WITH sellers AS (
    SELECT DISTINCT client_id, purchase_month
    FROM monthly_sales
    WHERE gross_sales > 0 AND purchase_month = (SELECT max(purchase_month) FROM monthly_sales)
), paid AS (
    SELECT * FROM plan_subscription WHERE NOT contains(plan_id, 'Free')
), held AS (
    SELECT DISTINCT client_id, token_id
    FROM auth_token SEMI JOIN sellers USING (client_id) SEMI JOIN paid USING (client_id)
    WHERE token_id IS NOT NULL
), gaps AS (
    SELECT client_id, upper(trim(asin, ' ')) AS code, count(*) AS missing_listings,
           count(*) FILTER ((product_cost IS NULL) <> (shipping_cost IS NULL)) AS half_entered
    FROM held JOIN listing USING (token_id)
    WHERE is_active AND coalesce(product_cost + shipping_cost, 0) <= 0 AND code <> ''
    GROUP BY ALL
)
SELECT client_id,
       (row_number() OVER (PARTITION BY client_id ORDER BY missing_listings DESC, code))::INT
           AS place,
       code AS asin, missing_listings, half_entered
FROM gaps
QUALIFY place <= 10
