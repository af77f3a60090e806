-- Bridge from GMV to total paid, each term and the residual.
WITH t AS (
    SELECT CAST(coalesce(sum(order_value), 0) AS DECIMAL(38,2)) AS gmv,
           CAST(coalesce(sum(paid_value) FILTER (WHERE items_qty IS NULL), 0) AS DECIMAL(38,2)) AS paid_without_items,
           CAST(coalesce(sum(paid_value - order_value) FILTER (WHERE items_qty IS NOT NULL), 0) AS DECIMAL(38,2)) AS net_overpaid,
           CAST(coalesce(sum(order_value) FILTER (WHERE items_qty IS NOT NULL AND paid_value IS NULL), 0) AS DECIMAL(38,2)) AS unpaid_value,
           CAST(coalesce((SELECT sum(payment_value) FROM fact_payments), 0) AS DECIMAL(38,2)) AS total_paid
    FROM fact_orders
)
SELECT *, CAST(gmv + paid_without_items + net_overpaid - unpaid_value - total_paid AS DECIMAL(38,2)) AS residual FROM t
