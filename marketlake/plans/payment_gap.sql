-- Paid on line-less orders, net gap on the rest, overpaid and unpaid counts.
SELECT CAST(sum(paid_value) FILTER (WHERE items_qty IS NULL) AS DECIMAL(38,2)) AS paid_on_orders_without_items,
       CAST(sum(paid_value - order_value) FILTER (WHERE items_qty IS NOT NULL) AS DECIMAL(38,2))
           AS net_gap_on_orders_with_items,
       CAST(count(*) FILTER (WHERE items_qty IS NOT NULL AND paid_value - order_value > 0.01) AS BIGINT) AS overpaid_orders,
       CAST(count(*) FILTER (WHERE paid_value IS NULL) AS BIGINT) AS orders_without_payment
FROM fact_orders
