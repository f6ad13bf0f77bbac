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
), changes AS (
    SELECT *, timezone('America/Los_Angeles', timezone('UTC', changed_at))::DATE AS changed_on
    FROM listing_change
), days AS (
    SELECT unnest(generate_series(min(changed_on), max(changed_on), INTERVAL 1 DAY))::DATE AS date
    FROM changes
), deciding AS (
    SELECT * FROM days JOIN changes ON changed_on <= date
    QUALIFY row_number()
        OVER (PARTITION BY date, listing_id ORDER BY changed_at DESC, change_id DESC) = 1
), daily AS (
    SELECT date, token_id, is_active, product_cost + shipping_cost AS cogs
    FROM (SELECT *, unnest((SELECT list(date) FROM days)) AS date FROM listing)
    ANTI JOIN deciding USING (date, listing_id)
    UNION ALL
    SELECT date, token_id, is_active, product_cost + shipping_cost
    FROM deciding WHERE op <> 'delete'
), counts AS (
    SELECT date, count(is_active) AS active_listings, count(*) FILTER (cogs > 0) AS costed_listings
    FROM days LEFT JOIN (FROM daily SEMI JOIN held USING (token_id) WHERE is_active) USING (date)
    GROUP BY date
)
SELECT *, costed_listings / nullif(active_listings, 0) AS cogs_adoption,
       costed_listings - lag(costed_listings) OVER (ORDER BY date) AS costed_change
FROM counts
