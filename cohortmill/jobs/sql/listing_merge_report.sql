WITH deciding AS (
    SELECT * FROM listing_change
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY changed_at DESC, change_id DESC) = 1
), compared AS (
    SELECT *, (SELECT count(*) FROM listing WHERE listing_id = c.listing_id) AS old_rows,
           (SELECT count(*)
            FROM listing l
            WHERE l.listing_id = c.listing_id
              AND l.token_id IS NOT DISTINCT FROM c.token_id
              AND l.asin IS NOT DISTINCT FROM c.asin
              AND l.product_cost IS NOT DISTINCT FROM c.product_cost
              AND l.shipping_cost IS NOT DISTINCT FROM c.shipping_cost
              AND l.is_active IS NOT DISTINCT FROM c.is_active) AS equal_rows
    FROM deciding c
)
SELECT listing_id, change_id, old_rows,
       CASE WHEN op = 'delete' THEN if(old_rows = 0, 'ignored', 'deleted')
            WHEN old_rows = 0 THEN 'inserted'
            WHEN old_rows = equal_rows THEN 'unchanged'
            ELSE 'updated' END AS outcome,
       if(op = 'delete', NULL, coalesce(product_cost + shipping_cost, 0))::DECIMAL(19, 2) AS cogs
FROM compared
