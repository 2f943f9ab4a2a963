-- One row per cohort and month in which it bought.
WITH bought AS (
    SELECT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp)::DATE AS bought_in,
           min(bought_in) OVER (PARTITION BY person) AS cohort_month
    FROM keyed_orders JOIN keyed_customers USING (customer_id)
    WHERE person IS NOT NULL AND bought_in IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT person) AS cohort_size FROM bought GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, bought_in)::INTEGER AS months_since,
       count(DISTINCT person) AS active_persons, cohort_size, active_persons / cohort_size AS retention
FROM bought JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
