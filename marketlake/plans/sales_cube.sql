-- Sales figures of every combination of month, state and category, with all subtotals, counted over the lines.
WITH lines AS (
    SELECT CAST(date_trunc('month', s.date_key) AS DATE) AS m, c.state AS s, coalesce(p.category, 'unknown') AS c,
           s.order_id, s.customer_unique_id AS person, s.total_value, f.is_late, f.review_score AS score
    FROM fact_sales s JOIN dim_customer c USING (customer_unique_id) LEFT JOIN dim_product p USING (product_id)
    JOIN fact_orders f ON f.order_id = s.order_id
    WHERE s.order_status NOT IN ('canceled', 'unavailable') AND s.date_key IS NOT NULL
)
SELECT m AS month, s AS state, c AS category, count(DISTINCT order_id) AS orders, count(DISTINCT person) AS customers,
       coalesce(sum(total_value), 0) AS gmv,
       100.0 * count(DISTINCT order_id) FILTER (WHERE is_late) / nullif(count(DISTINCT order_id) FILTER (WHERE is_late IS NOT NULL), 0)
           AS pct_late,
       (count(DISTINCT order_id) FILTER (WHERE score = 1) + 2 * count(DISTINCT order_id) FILTER (WHERE score = 2)
        + 3 * count(DISTINCT order_id) FILTER (WHERE score = 3) + 4 * count(DISTINCT order_id) FILTER (WHERE score = 4)
        + 5 * count(DISTINCT order_id) FILTER (WHERE score = 5))
       / nullif(count(DISTINCT order_id) FILTER (WHERE score IS NOT NULL), 0) AS avg_review
FROM lines GROUP BY CUBE (m, s, c)
