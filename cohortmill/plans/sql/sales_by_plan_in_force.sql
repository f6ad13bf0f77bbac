WITH attributed AS (
    SELECT *, (
        SELECT plan_id
        FROM plan_subscription p
        WHERE p.client_id = s.client_id AND plan_id IS NOT NULL AND started_at <= s.purchase_month
          AND (ended_at IS NULL OR ended_at > s.purchase_month)
        ORDER BY started_at DESC, plan_id
        LIMIT 1
    ) AS plan_id
    FROM monthly_sales s
    WHERE purchase_month IS NOT NULL
)
SELECT purchase_month, plan_id, count(*) AS row_count,
       count(DISTINCT client_id) FILTER (gross_sales > 0) AS sellers,
       coalesce(sum(gross_sales), 0)::DECIMAL(28, 2) AS net_sales
FROM attributed
GROUP BY ALL
