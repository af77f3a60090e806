-- The rows behind the gate's reference and money checks.
WITH totals AS (SELECT order_id, sum(total_value) AS items FROM fact_sales GROUP BY order_id)
SELECT 'lines_without_order' AS check_name, order_id, order_item_id, price AS amount
FROM clean_order_lines WHERE NOT EXISTS (FROM clean_orders o WHERE o.order_id = clean_order_lines.order_id)
UNION ALL
SELECT 'lines_without_product', order_id, order_item_id, price
FROM clean_order_lines WHERE NOT EXISTS (FROM clean_products p WHERE p.product_id = clean_order_lines.product_id)
UNION ALL
SELECT 'lines_without_seller', order_id, order_item_id, price
FROM clean_order_lines WHERE NOT EXISTS (FROM clean_merchants s WHERE s.seller_id = clean_order_lines.seller_id)
UNION ALL
SELECT 'gmv_difference', f.order_id, NULL, coalesce(f.order_value, 0) - coalesce(t.items, 0)
FROM fact_orders f LEFT JOIN totals t USING (order_id) WHERE coalesce(f.order_value, 0) <> coalesce(t.items, 0)
UNION ALL
SELECT 'bridge_residual', order_id, NULL, -paid_value
FROM fact_orders WHERE items_qty IS NOT NULL AND order_value IS NULL AND paid_value <> 0
