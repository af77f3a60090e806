-- Dense 7 x 24 grid of orders by purchase weekday (Monday = 0) and hour.
WITH cells AS (
    SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour
    FROM range(7) t(w), range(24) u(h)
), counts AS (
    SELECT CAST((dayofweek(purchase_ts) + 6) % 7 AS INTEGER) AS weekday, CAST(hour(purchase_ts) AS INTEGER) AS hour,
           count(*) AS orders
    FROM clean_orders WHERE purchase_ts IS NOT NULL GROUP BY 1, 2
)
SELECT c.weekday, c.hour, CAST(coalesce(n.orders, 0) AS BIGINT) AS orders
FROM cells c LEFT JOIN counts n USING (weekday, hour)
