WITH sellers AS (
    SELECT client_id FROM monthly_sales
    WHERE gross_sales > 0 AND purchase_month = (SELECT max(purchase_month) FROM monthly_sales)
      AND client_id IN (SELECT client_id FROM plan_subscription WHERE NOT contains(plan_id, 'Free'))
), sides AS (
    SELECT false AS later, *,
           token_id IN (SELECT token_id FROM auth_token SEMI JOIN sellers USING (client_id)) AS held
    FROM listing
    UNION ALL
    SELECT true, *,
           token_id IN (SELECT token_id FROM auth_token_later SEMI JOIN sellers USING (client_id))
    FROM listing_later
), levels AS (
    SELECT listing_id, later,
           CASE WHEN held AND is_active AND product_cost::DECIMAL(38, 2) + shipping_cost > 0 THEN 4
                WHEN held AND is_active THEN 3 WHEN held THEN 2 ELSE 1 END AS level
    FROM sides
), ids AS (
    SELECT coalesce(max(level) FILTER (NOT later), 0) AS was,
           coalesce(max(level) FILTER (later), 0) AS now,
           count(*) FILTER (NOT later AND level >= 3) AS ab,
           count(*) FILTER (NOT later AND level = 4) AS cb,
           count(*) FILTER (later AND level >= 3) AS aa,
           count(*) FILTER (later AND level = 4) AS ca
    FROM levels GROUP BY listing_id
), causes AS (
    SELECT CASE WHEN was = 0 THEN 'added' WHEN now = 0 THEN 'removed'
                WHEN (was >= 2) <> (now >= 2) THEN 'cohort'
                WHEN (was >= 3) <> (now >= 3) THEN 'activity'
                WHEN was <> now THEN 'costs' ELSE 'steady' END AS cause,
           sum(ab)::BIGINT AS active_before, sum(cb)::BIGINT AS costed_before,
           sum(aa)::BIGINT AS active_after, sum(ca)::BIGINT AS costed_after
    FROM ids GROUP BY cause
)
SELECT *, (costed_after - costed_before - (active_after - active_before)
           * (sum(costed_before) OVER () / nullif(sum(active_before) OVER (), 0)))
          / nullif(sum(active_after) OVER (), 0) AS contribution
FROM causes
