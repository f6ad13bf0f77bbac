WITH tracked AS (
    SELECT DISTINCT client_id, upper(trim(asin, ' ')) AS code
    FROM tracked_product
    WHERE client_id IS NOT NULL AND code <> ''
), listed AS (
    SELECT token_id, upper(trim(asin, ' ')) AS code FROM listing WHERE is_active AND code <> ''
), own AS (
    SELECT DISTINCT client_id, code FROM listed JOIN auth_token USING (token_id)
), classed AS (
    SELECT client_id, code IN (SELECT code FROM listed) AS is_listed,
           EXISTS (FROM own WHERE client_id = t.client_id AND code = t.code) AS is_own
    FROM tracked t
)
SELECT client_id, count(*) AS tracked_asins, count(*) FILTER (is_own) AS own_asins,
       count(*) FILTER (is_listed AND NOT is_own) AS competitor_asins,
       count(*) FILTER (NOT is_listed) AS unlisted_asins,
       (SELECT count(*) FROM (FROM own EXCEPT FROM tracked) WHERE client_id = classed.client_id)
           AS untracked_own_asins
FROM classed
GROUP BY client_id
