WITH lists AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS size
    FROM (SELECT DISTINCT product_id, phrase_id FROM tracked_keyword)
    WHERE product_id IS NOT NULL AND phrase_id IS NOT NULL
    QUALIFY size >= 5
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM lists a JOIN lists b ON a.phrase_id = b.phrase_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
