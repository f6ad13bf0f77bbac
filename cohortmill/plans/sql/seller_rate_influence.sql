WITH sellers AS (
    SELECT DISTINCT client_id, purchase_month
    FROM monthly_sales
    WHERE gross_sales > 0 AND purchase_month = (SELECT max(purchase_month) FROM monthly_sales)
), paid AS (
    SELECT * FROM plan_subscription WHERE NOT contains(plan_id, 'Free')
), started AS (
    SELECT client_id FROM client_account WHERE profits_started AND client_id IS NOT NULL
), joined AS (
    SELECT s.client_id, e.client_id IS NOT NULL AS has_started
    FROM sellers s
    JOIN paid p ON p.client_id IS NOT DISTINCT FROM s.client_id
    LEFT JOIN (SELECT client_id FROM started JOIN paid USING (client_id)) e
        ON e.client_id = s.client_id
), held AS (
    SELECT DISTINCT client_id, token_id
    FROM auth_token SEMI JOIN sellers USING (client_id) SEMI JOIN paid USING (client_id)
    WHERE token_id IS NOT NULL
), costs AS (
    SELECT token_id, coalesce(product_cost + shipping_cost > 0, false) AS costed
    FROM listing SEMI JOIN held USING (token_id)
    WHERE is_active
), votes (rate, client_id, owned, vote) AS (
    SELECT 'start', client_id, true, has_started::INT FROM joined
    UNION ALL
    SELECT 'email', j.client_id, true,
           (r.client_id IS NOT NULL AND daily::BIGINT + weekly + monthly IS DISTINCT FROM 0)::INT
    FROM joined j LEFT JOIN report_settings r ON r.client_id = j.client_id
    WHERE has_started
    UNION ALL
    SELECT 'cogs', holder, holders = 1, costed::INT
    FROM costs
    JOIN (SELECT token_id, min(client_id) AS holder, count(*) AS holders FROM held GROUP BY ALL)
        USING (token_id)
), sums AS (
    SELECT rate, client_id, owned, sum(vote) AS yes, count(*) AS n FROM votes GROUP BY ALL
), lifts AS (
    SELECT left_out, rate,
           sum(yes) / sum(n) - sum(yes) FILTER (stays) / sum(n) FILTER (stays) AS lift
    FROM (
        SELECT *, NOT owned OR client_id IS DISTINCT FROM left_out AS stays
        FROM (SELECT *, unnest((SELECT list(DISTINCT client_id) FROM joined)) AS left_out FROM sums)
    )
    GROUP BY ALL
)
SELECT left_out AS client_id,
       max(lift) FILTER (rate = 'start') AS profit_started_rate_lift,
       max(lift) FILTER (rate = 'cogs') AS cogs_adoption_lift,
       max(lift) FILTER (rate = 'email') AS summary_email_subscriptions_lift
FROM lifts
GROUP BY left_out
