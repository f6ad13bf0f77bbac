WITH RECURSIVE subscriptions AS (
    SELECT *, NOT contains(plan_id, 'Free') AS is_paid
    FROM plan_subscription
    WHERE client_id IS NOT NULL AND plan_id IS NOT NULL AND started_at IS NOT NULL
), month_starts AS (
    SELECT unnest(generate_series(
               date_trunc('month', min(started_at)), max(started_at), INTERVAL 1 MONTH
           )) AS t
    FROM subscriptions
), observed AS (
    SELECT client_id, t,
           CASE bool_or(is_paid) FILTER (ended_at IS NULL OR ended_at > t)
               WHEN true THEN 'paid' WHEN false THEN 'free' ELSE 'lapsed' END AS state
    FROM subscriptions JOIN month_starts ON started_at <= t
    GROUP BY client_id, t
), moves AS (
    SELECT state, lead(state) OVER (PARTITION BY client_id ORDER BY t) AS next_state FROM observed
), states AS (
    SELECT unnest(['paid', 'free', 'lapsed']) AS origin
), shares AS (
    SELECT origin, target,
           coalesce(
               (SELECT avg((next_state = target)::INT) FROM moves WHERE state = origin),
               (origin = target)::INT
           ) AS part
    FROM (SELECT origin, unnest(['paid', 'free', 'lapsed']) AS target FROM states)
), mix (months_ahead, state, clients) AS (
    SELECT 0, origin,
           (SELECT count(*) FROM moves WHERE state = origin AND next_state IS NULL)::DOUBLE
    FROM states
    UNION ALL
    SELECT months_ahead + 1, target, sum(clients * part)
    FROM mix JOIN shares ON origin = state
    WHERE months_ahead < 12
    GROUP BY months_ahead, target
)
SELECT * FROM mix
