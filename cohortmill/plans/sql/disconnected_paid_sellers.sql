WITH sellers AS (
    SELECT DISTINCT client_id, purchase_month
    FROM monthly_sales
    WHERE gross_sales > 0 AND purchase_month = (SELECT max(purchase_month) FROM monthly_sales)
), paid AS (
    SELECT * FROM plan_subscription WHERE NOT contains(plan_id, 'Free')
), broken AS (
    SELECT client_id, region, count(DISTINCT token_id) AS inactive_tokens, list(token_id) AS ids
    FROM auth_token SEMI JOIN sellers USING (client_id) SEMI JOIN paid USING (client_id)
    WHERE region IN ('EU', 'FE', 'NA') AND status IS NOT NULL
    GROUP BY client_id, region
    HAVING NOT bool_or(status)
)
SELECT client_id, region, inactive_tokens,
       (SELECT count(*) FROM listing WHERE is_active AND list_contains(ids, token_id))
           AS stranded_listings,
       EXISTS (FROM auth_token WHERE client_id = broken.client_id AND status)
           AS connected_elsewhere,
       (SELECT sum(gross_sales)::DECIMAL(28, 2)
        FROM monthly_sales SEMI JOIN sellers USING (client_id, purchase_month)
        WHERE client_id = broken.client_id) AS latest_sales
FROM broken
