WITH dated AS (
    SELECT client_id, date_trunc('month', purchase_month)::DATE AS purchase_month, gross_sales
    FROM monthly_sales
    WHERE client_id IS NOT NULL AND purchase_month IS NOT NULL
), started AS (
    SELECT client_id FROM client_account WHERE profits_started AND client_id IS NOT NULL
), members AS (
    SELECT client_id, min(purchase_month) AS cohort_month,
           client_id IN (FROM started) AS profits_started
    FROM dated
    WHERE gross_sales > 0
    GROUP BY client_id
), ages AS (
    SELECT *, unnest(generate_series(
               0, date_diff('month', cohort_month, (SELECT max(purchase_month) FROM dated))
           ))::INT AS months_since
    FROM members
)
SELECT cohort_month, profits_started, months_since, count(DISTINCT a.client_id) AS cohort_size,
       count(DISTINCT d.client_id) AS retained, retained / cohort_size AS retention
FROM ages a
LEFT JOIN (FROM dated WHERE gross_sales > 0) d
    ON d.client_id = a.client_id AND d.purchase_month = cohort_month + to_months(months_since)
GROUP BY cohort_month, profits_started, months_since
