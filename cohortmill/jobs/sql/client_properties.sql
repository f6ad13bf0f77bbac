WITH sellers AS (
    SELECT DISTINCT client_id, purchase_month
    FROM monthly_sales
    WHERE gross_sales > 0 AND purchase_month = (SELECT max(purchase_month) FROM monthly_sales)
), paid AS (
    SELECT * FROM plan_subscription WHERE NOT contains(plan_id, 'Free')
), started AS (
    SELECT client_id FROM client_account WHERE profits_started AND client_id IS NOT NULL
), notified AS (
    SELECT client_id
    FROM report_settings
    WHERE daily::BIGINT + weekly + monthly IS DISTINCT FROM 0 AND client_id IS NOT NULL
), keyword_counts AS (
    SELECT client_id, count(DISTINCT phrase_id) AS keywords
    FROM tracked_product LEFT JOIN tracked_keyword USING (product_id)
    GROUP BY client_id
), own AS (
    SELECT client_id, product_cost + shipping_cost > 0 AS costed
    FROM (SELECT DISTINCT client_id, token_id FROM auth_token) JOIN listing USING (token_id)
    WHERE is_active
)
SELECT id AS client_id,
       EXISTS (FROM paid WHERE client_id = id) AS paid,
       EXISTS (FROM sellers WHERE client_id = id) AS seller,
       id IN (FROM started) AS profits_started,
       id IN (FROM notified) AS notification_on,
       (SELECT count(DISTINCT token_id) FROM auth_token WHERE client_id = id AND status)
           AS active_tokens,
       (SELECT count(*) FROM own WHERE client_id = id) AS active_listings,
       (SELECT count(*) FROM own WHERE client_id = id AND costed) AS costed_listings,
       coalesce((SELECT keywords FROM keyword_counts WHERE client_id = id), 0) AS keywords
FROM (SELECT DISTINCT client_id AS id FROM client_account WHERE client_id IS NOT NULL)
