WITH regions AS (
    SELECT DISTINCT client_id, status, if(region IN ('EU', 'FE', 'NA'), region, 'other') AS area
    FROM auth_token
    WHERE client_id IS NOT NULL AND status IS NOT NULL
), mixes AS (
    SELECT coalesce(string_agg(area, '+' ORDER BY area) FILTER (status), 'none') AS active_regions,
           coalesce(string_agg(area, '+' ORDER BY area) FILTER (NOT status), 'none')
               AS inactive_regions
    FROM regions
    GROUP BY client_id
)
SELECT active_regions, inactive_regions, count(*) AS clients,
       count(*) / (SELECT count(*) FROM mixes) AS client_share
FROM mixes
GROUP BY active_regions, inactive_regions
