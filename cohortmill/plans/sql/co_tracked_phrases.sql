WITH lists AS (
    SELECT *, count(*) OVER (PARTITION BY phrase_id) AS products
    FROM (SELECT DISTINCT product_id, phrase_id FROM tracked_keyword)
    WHERE product_id IS NOT NULL AND phrase_id IS NOT NULL
), pairs AS (
    SELECT a.phrase_id AS phrase_a, b.phrase_id AS phrase_b, count(*) AS together,
           a.products AS products_a, b.products AS products_b
    FROM lists a JOIN lists b ON a.product_id = b.product_id AND a.phrase_id < b.phrase_id
    GROUP BY ALL
)
SELECT *, together / products_a AS confidence,
       together * (SELECT count(DISTINCT product_id) FROM lists) / (products_a * products_b) AS lift
FROM pairs
WHERE together >= 3
