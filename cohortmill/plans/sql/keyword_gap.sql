WITH products AS (
    SELECT product_id, client_id, upper(trim(asin, ' ')) AS code
    FROM tracked_product
    WHERE client_id IS NOT NULL AND code <> ''
), tracked AS (
    SELECT DISTINCT client_id, code, phrase_id
    FROM products JOIN tracked_keyword USING (product_id)
    WHERE phrase_id IS NOT NULL
)
SELECT client_id, code AS asin,
       (row_number() OVER (PARTITION BY client_id, code
           ORDER BY other_clients DESC, phrase_id))::INT
           AS place,
       phrase_id, other_clients
FROM (SELECT DISTINCT client_id, code FROM products)
JOIN (SELECT code, phrase_id, count(*) AS other_clients FROM tracked GROUP BY ALL) USING (code)
ANTI JOIN tracked USING (client_id, code, phrase_id)
QUALIFY place <= 5
