WITH costed AS (
    SELECT listing_id, token_id, upper(trim(asin, ' ')) AS code,
           (product_cost + shipping_cost)::DECIMAL(19, 2) AS cogs
    FROM listing
    WHERE is_active AND cogs > 0 AND code <> ''
), medians AS (
    SELECT code, count(*) AS peers, list(cogs ORDER BY cogs)[(count(*) + 1) // 2] AS median_cogs
    FROM costed
    GROUP BY code
)
SELECT listing_id, token_id, code AS asin, cogs, median_cogs, peers,
       if(cogs > median_cogs, 'high', 'low') AS direction
FROM costed JOIN medians USING (code)
WHERE peers >= 5 AND (cogs > 10 * median_cogs OR 10 * cogs < median_cogs)
