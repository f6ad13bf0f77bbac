WITH cells AS (
    SELECT 'client_account' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM client_account)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'plan_subscription', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM plan_subscription)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'auth_token', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM auth_token)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'report_settings', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM report_settings)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'monthly_sales', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM monthly_sales)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'listing', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM listing)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'tracked_product', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM tracked_product)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'tracked_keyword', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM tracked_keyword)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counts AS (
    SELECT table_name, column_name, cell, count(*) AS n FROM cells GROUP BY ALL
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_values,
       count(cell) AS distinct_values,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_value_rows
FROM information_schema.columns LEFT JOIN counts USING (table_name, column_name)
WHERE table_name IN ('client_account', 'plan_subscription', 'auth_token', 'report_settings',
                     'monthly_sales', 'listing', 'tracked_product', 'tracked_keyword')
GROUP BY table_name, column_name
