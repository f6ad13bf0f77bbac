WITH runs AS (
    SELECT DISTINCT signed_up_at::DATE AS run_date,
           unnest(['UTC', 'America/Los_Angeles']) AS source_tz
    FROM client_account
    WHERE signed_up_at IS NOT NULL
)
SELECT run_date, source_tz,
       timezone('America/Los_Angeles', timezone(source_tz, run_date::TIMESTAMP)) AS report_time,
       year(report_time) AS year, month(report_time) AS month, report_time::DATE AS date
FROM runs
