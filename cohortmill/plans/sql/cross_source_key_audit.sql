WITH keys (key_name, table_name, id) AS (
    SELECT 'client_id', 'client_account', client_id FROM client_account
    UNION ALL SELECT 'client_id', 'plan_subscription', client_id FROM plan_subscription
    UNION ALL SELECT 'client_id', 'auth_token', client_id FROM auth_token
    UNION ALL SELECT 'client_id', 'report_settings', client_id FROM report_settings
    UNION ALL SELECT 'client_id', 'monthly_sales', client_id FROM monthly_sales
    UNION ALL SELECT 'client_id', 'tracked_product', client_id FROM tracked_product
    UNION ALL SELECT 'token_id', 'auth_token', token_id FROM auth_token
    UNION ALL SELECT 'token_id', 'listing', token_id FROM listing
    UNION ALL SELECT 'product_id', 'tracked_product', product_id FROM tracked_product
    UNION ALL SELECT 'product_id', 'tracked_keyword', product_id FROM tracked_keyword
), links (key_name, child_table, parent_table) AS (
    VALUES ('client_id', 'plan_subscription', 'client_account'),
           ('client_id', 'auth_token', 'client_account'),
           ('client_id', 'report_settings', 'client_account'),
           ('client_id', 'monthly_sales', 'client_account'),
           ('client_id', 'tracked_product', 'client_account'),
           ('client_id', 'monthly_sales', 'plan_subscription'),
           ('token_id', 'listing', 'auth_token'),
           ('product_id', 'tracked_keyword', 'tracked_product')
), parents AS (
    SELECT key_name, table_name AS parent_table, id, count(*) AS n FROM keys GROUP BY ALL
)
SELECT child_table, parent_table, count(present) AS child_rows,
       count(present) - count(id) AS null_keys,
       count(id) - count(n) AS orphan_rows,
       count(DISTINCT id) FILTER (n IS NULL) AS orphan_keys,
       count(*) FILTER (n > 1) AS multiplied_rows,
       coalesce(sum(n), 0)::BIGINT AS joined_rows
FROM links
LEFT JOIN (SELECT key_name, table_name AS child_table, id, true AS present FROM keys)
    USING (key_name, child_table)
LEFT JOIN parents USING (key_name, parent_table, id)
GROUP BY child_table, parent_table
