-- Busiest day, ratio to the autumn median, late-November flag, total orders.
WITH peak AS (SELECT date_key, orders FROM daily_orders ORDER BY orders DESC, date_key LIMIT 1),
base AS (SELECT CAST(median(orders) AS DOUBLE) AS m FROM daily_orders
         WHERE date_key BETWEEN DATE '2017-10-01' AND DATE '2017-11-15')
SELECT p.date_key AS peak_date, p.orders AS peak_orders, b.m AS baseline_median,
       p.orders / b.m AS peak_ratio,
       month(p.date_key) = 11 AND day(p.date_key) BETWEEN 22 AND 28 AS is_black_friday,
       CAST((SELECT sum(orders) FROM daily_orders) AS BIGINT) AS total_orders
FROM peak p, base b
