WITH sellers AS (
    SELECT DISTINCT client_id, purchase_month
    FROM monthly_sales
    WHERE gross_sales > 0 AND purchase_month = (SELECT max(purchase_month) FROM monthly_sales)
), started AS (
    SELECT client_id FROM client_account WHERE profits_started AND client_id IS NOT NULL
), notified AS (
    SELECT client_id
    FROM report_settings
    WHERE daily::BIGINT + weekly + monthly IS DISTINCT FROM 0 AND client_id IS NOT NULL
), members AS (
    SELECT DISTINCT plan_id, client_id,
           client_id IN (SELECT client_id FROM sellers) AS sells,
           client_id IN (FROM started) AS has_started,
           client_id IN (FROM notified) AS is_on
    FROM plan_subscription
    WHERE plan_id IS NOT NULL
), counts AS (
    SELECT plan_id, NOT contains(plan_id, 'Free') AS paid, count(client_id) AS clients,
           count(*) FILTER (sells) AS sellers,
           count(*) FILTER (sells AND has_started) AS started,
           count(*) FILTER (sells AND has_started AND is_on) AS notified
    FROM members
    GROUP BY plan_id
)
SELECT *, started / nullif(sellers, 0) AS started_rate, notified / nullif(started, 0) AS email_rate
FROM counts
