-- Orders without any line, per status.
SELECT order_status, CAST(count(*) AS BIGINT) AS orders FROM fact_orders WHERE items_qty IS NULL GROUP BY 1
