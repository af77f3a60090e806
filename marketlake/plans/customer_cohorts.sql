-- Repeat buying per first-purchase month and months since.
WITH kept AS (
    SELECT customer_unique_id AS person, date_trunc('month', date_key) AS month, order_value,
           min(date_trunc('month', date_key)) OVER (PARTITION BY customer_unique_id) AS cohort
    FROM fact_orders WHERE order_status NOT IN ('canceled', 'unavailable') AND date_key IS NOT NULL
),
sizes AS (SELECT cohort, count(DISTINCT person) AS people FROM kept GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       people AS cohort_size, count(DISTINCT person) AS customers, count(DISTINCT person) / people AS share, count(*) AS orders,
       coalesce(sum(order_value), 0) AS gmv
FROM kept JOIN sizes USING (cohort) GROUP BY cohort, month, people
