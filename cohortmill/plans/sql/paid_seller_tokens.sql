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
), costs AS (
    SELECT token_id, coalesce(product_cost + shipping_cost > 0, false) AS costed
    FROM listing SEMI JOIN held USING (token_id)
    WHERE is_active
)
SELECT client_id, token_id, (SELECT max(purchase_month) FROM monthly_sales) AS purchase_month,
       (SELECT count(*) FROM paid WHERE client_id = held.client_id) AS paid_subscriptions,
       (SELECT count(*) FROM costs WHERE token_id = held.token_id) AS active_listings,
       (SELECT count(*) FROM costs WHERE token_id = held.token_id AND costed) AS costed_listings
FROM held
