WITH tokens AS (
    SELECT true AS mirrored, * FROM auth_token ANTI JOIN token_change USING (token_id)
    UNION ALL BY NAME
    (SELECT DISTINCT ON (token_id) true AS mirrored, * FROM token_change
     ORDER BY changed_at DESC, change_id DESC)
    UNION ALL BY NAME
    SELECT false AS mirrored, * FROM auth_token_later
), listings AS (
    SELECT true AS mirrored, * FROM listing ANTI JOIN listing_change USING (listing_id)
    UNION ALL BY NAME
    (SELECT DISTINCT ON (listing_id) true AS mirrored, * FROM listing_change
     ORDER BY changed_at DESC, change_id DESC)
    UNION ALL BY NAME
    SELECT false AS mirrored, * FROM listing_later
), cells AS (
    SELECT 'auth_token' AS table_name, token_id AS row_id, mirrored, op,
           ['client_id', 'token', 'region', 'status'] AS names,
           [client_id::TEXT, token, region, status::TEXT] AS cells
    FROM tokens
    UNION ALL
    SELECT 'listing', listing_id, mirrored, op,
           ['token_id', 'asin', 'product_cost', 'shipping_cost', 'is_active'],
           [token_id::TEXT, asin, product_cost::TEXT, shipping_cost::TEXT, is_active::TEXT]
    FROM listings
), ids AS (
    SELECT table_name, row_id, names,
           list_sort(coalesce(list(cells) FILTER (mirrored), [])) AS m,
           list_sort(coalesce(list(cells) FILTER (NOT mirrored), [])) AS e
    FROM cells WHERE op IS DISTINCT FROM 'delete' GROUP BY table_name, row_id, names
), drifted AS (
    SELECT *, CASE WHEN len(m) = 0 THEN 'missing' WHEN len(e) = 0 THEN 'extra'
                   WHEN list_sort(list_distinct(m)) IS DISTINCT FROM list_sort(list_distinct(e))
                   THEN 'changed' ELSE 'repeats' END AS drift
    FROM ids WHERE m IS DISTINCT FROM e
)
SELECT table_name, row_id, drift, len(m) AS mirror_rows, len(e) AS extract_rows,
       CASE WHEN drift = 'changed' THEN coalesce(array_to_string(list_filter(names, lambda name, n:
           list_sort(list_distinct(list_transform(m, lambda r: [r[n]]))) IS DISTINCT FROM
           list_sort(list_distinct(list_transform(e, lambda r: [r[n]])))
       ), ','), '') END AS changed_columns
FROM drifted
