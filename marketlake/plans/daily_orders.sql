-- Active orders per day, zero-filled between first and last busy day, centred 7-day mean.
WITH per_day AS (
    SELECT date_key, count(*) AS orders FROM fact_orders
    WHERE order_status NOT IN ('canceled', 'unavailable') AND date_key BETWEEN DATE '2017-01-01' AND DATE '2018-08-31'
    GROUP BY 1
), days AS (
    SELECT CAST(unnest(generate_series(min(date_key), max(date_key), INTERVAL 1 DAY)) AS DATE) AS date_key FROM per_day
), dense AS (
    SELECT d.date_key, CAST(coalesce(p.orders, 0) AS BIGINT) AS orders FROM days d LEFT JOIN per_day p USING (date_key)
)
SELECT date_key, orders,
       CASE WHEN count(*) OVER w = 7 THEN avg(orders) OVER w END AS avg_7d
FROM dense
WINDOW w AS (ORDER BY date_key ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
