-- Headline KPIs of active orders over the whole period.
SELECT CAST(count(*) AS BIGINT) AS orders, CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS customers,
       CAST(sum(order_value) AS DECIMAL(33,2)) AS gmv,
       CAST(round(avg(CAST(order_value AS DECIMAL(23,2))), 2) AS DECIMAL(24,2)) AS aov,
       round(100 * avg(CAST(is_late AS INTEGER)), 2) AS pct_late,
       round(avg(review_score), 2) AS avg_review
FROM fact_orders
WHERE order_status NOT IN ('canceled', 'unavailable')
