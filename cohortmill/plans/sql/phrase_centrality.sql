WITH RECURSIVE pairs AS (
    SELECT DISTINCT [0, product_id] AS product, [1, phrase_id] AS phrase
    FROM tracked_keyword
    WHERE product_id IS NOT NULL AND phrase_id IS NOT NULL
), edges AS (
    SELECT *, count(*) OVER (PARTITION BY node) AS degree, count(DISTINCT node) OVER () AS n
    FROM (
        SELECT product AS node, phrase AS neighbour FROM pairs
        UNION ALL SELECT phrase, product FROM pairs
    )
), scores (step, node, links, score) AS (
    SELECT DISTINCT 0, node, degree, 1 / n FROM edges
    UNION ALL
    SELECT step + 1, neighbour, count(*), 0.15 / n + 0.85 * sum(score / degree)
    FROM scores JOIN edges USING (node)
    WHERE step < 20
    GROUP BY step, neighbour, n
)
SELECT node[2] AS phrase_id, links AS products, score FROM scores WHERE step = 20 AND node[1] = 1
