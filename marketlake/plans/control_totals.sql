-- GMV from lines, GMV from orders, total paid, orders without lines.
SELECT CAST((SELECT sum(total_value) FROM fact_sales) AS DECIMAL(23,2)) AS gmv_items,
       CAST(sum(order_value) AS DECIMAL(33,2)) AS gmv_orders,
       CAST((SELECT sum(payment_value) FROM fact_payments) AS DECIMAL(22,2)) AS total_paid,
       CAST(count(*) FILTER (WHERE items_qty IS NULL) AS BIGINT) AS orders_without_items
FROM fact_orders
