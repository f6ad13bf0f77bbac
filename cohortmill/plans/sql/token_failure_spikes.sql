WITH days AS (
    SELECT unnest(generate_series(min(changed_at)::DATE, max(changed_at)::DATE,
               INTERVAL 1 DAY))::DATE
               AS date
    FROM token_change
), failures AS (
    SELECT region, date, count(DISTINCT token_id) AS failed_tokens
    FROM (SELECT date, unnest(['EU', 'FE', 'NA']) AS region FROM days)
    LEFT JOIN (
        SELECT *, changed_at::DATE AS date FROM token_change WHERE NOT status AND op <> 'delete'
    ) USING (region, date)
    GROUP BY ALL
)
SELECT *, if(count(*) OVER recent = 14, avg(failed_tokens) OVER recent, NULL) AS baseline,
       coalesce(failed_tokens > 2 * baseline, false) AS spike
FROM failures
WINDOW recent AS (PARTITION BY region ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
