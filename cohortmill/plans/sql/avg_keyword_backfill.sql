WITH tracked AS (
    SELECT client_id, phrase_id,
           coalesce(timezone('America/Los_Angeles', timezone('UTC', created_at))::DATE, '-infinity')
               AS created_on,
           greatest(created_on, timezone('America/Los_Angeles', timezone('UTC', added_at))::DATE)
               AS added_on
    FROM tracked_product LEFT JOIN tracked_keyword USING (product_id)
), firsts AS (
    SELECT true AS is_client, min(created_on) AS since FROM tracked GROUP BY client_id
    UNION ALL
    SELECT false, min(added_on)
    FROM tracked WHERE phrase_id IS NOT NULL GROUP BY client_id, phrase_id
), days AS (
    SELECT unnest(generate_series(min(since), max(since), INTERVAL 1 DAY))::DATE AS date
    FROM firsts
    WHERE isfinite(since)
)
SELECT date, count(*) FILTER (is_client) AS clients,
       count(*) FILTER (NOT is_client) AS total_keywords,
       total_keywords / clients AS avg_keyword
FROM days JOIN firsts ON since <= date
GROUP BY date
