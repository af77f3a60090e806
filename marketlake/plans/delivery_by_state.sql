-- Mean delivery days per state of the person's latest address.
SELECT c.state, CAST(count(*) AS BIGINT) AS orders, avg(o.delivery_days) AS avg_delivery_days
FROM fact_orders o JOIN dim_customer c USING (customer_unique_id)
WHERE o.delivery_days IS NOT NULL
GROUP BY 1
