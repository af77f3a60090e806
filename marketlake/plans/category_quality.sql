-- Per category with at least 500 delivered orders: order-level late share and review, line GMV.
WITH lines AS (SELECT s.*, p.category FROM fact_sales s JOIN dim_product p USING (product_id)),
pairs AS (SELECT DISTINCT order_id, category FROM lines),
per_order AS (
    SELECT p.category, count(*) AS orders, 100 * avg(CAST(o.is_late AS DOUBLE)) AS pct_late,
           avg(o.review_score) AS avg_review
    FROM pairs p JOIN fact_orders o USING (order_id) WHERE o.order_status = 'delivered' GROUP BY 1
),
gmv AS (SELECT category, CAST(sum(total_value) AS DOUBLE) AS gmv FROM lines WHERE order_status = 'delivered' GROUP BY 1)
SELECT p.category, CAST(p.orders AS BIGINT) AS orders, p.pct_late, p.avg_review, g.gmv
FROM per_order p LEFT JOIN gmv g USING (category)
WHERE p.category <> 'unknown' AND p.orders >= 500
