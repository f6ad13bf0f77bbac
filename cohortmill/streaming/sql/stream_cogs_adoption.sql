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
), deciding AS (
    SELECT * FROM listing_change
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY changed_at DESC, change_id DESC) = 1
), merged AS (
    FROM listing ANTI JOIN deciding USING (listing_id)
    UNION ALL BY NAME
    FROM deciding WHERE op <> 'delete'
)
SELECT count(*) AS active_listings,
       count(*) FILTER (product_cost + shipping_cost > 0) AS costed_listings,
       costed_listings / nullif(active_listings, 0) AS cogs_adoption
FROM merged SEMI JOIN held USING (token_id)
WHERE is_active
