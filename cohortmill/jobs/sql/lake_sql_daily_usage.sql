WITH daily AS (
    SELECT ts::DATE AS event_date, event_type, count(*) AS event_rows,
           count(DISTINCT user_id) AS users
    FROM events
    WHERE ts IS NOT NULL
    GROUP BY ALL
), weekly AS (
    SELECT *, (
        SELECT count(DISTINCT user_id)
        FROM events e
        WHERE e.event_type IS NOT DISTINCT FROM daily.event_type
          AND ts::DATE BETWEEN event_date - 6 AND event_date
    ) AS users_7d
    FROM daily
)
SELECT *, users / nullif(users_7d, 0) AS stickiness FROM weekly
