-- Orders delivered no later than their main seller's first answered review show no past reviews.
WITH first_answer AS (
    SELECT l.seller_id, min(r.answered_ts) AS first_ts
    FROM (SELECT DISTINCT seller_id, order_id FROM clean_order_lines WHERE seller_id IS NOT NULL) l
    JOIN clean_reviews r USING (order_id) GROUP BY 1
), main AS (
    SELECT order_id, seller_id FROM clean_order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY price DESC, order_item_id DESC) = 1
), checked AS (
    SELECT e.seller_past_reviews FROM extended_features e
    JOIN main m USING (order_id) JOIN clean_orders o USING (order_id) JOIN first_answer f ON f.seller_id = m.seller_id
    WHERE o.delivered_ts <= f.first_ts
)
SELECT CAST(count(*) AS BIGINT) AS checked, CAST(count(*) FILTER (WHERE seller_past_reviews > 0) AS BIGINT) AS violations
FROM checked
