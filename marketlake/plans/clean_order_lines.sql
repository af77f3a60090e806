-- Lines with a readable non-negative price, newest valid landing per (order, line).
WITH typed AS (
    SELECT order_id,
           CASE WHEN regexp_full_match(trim(order_item_id), '[+-]?[0-9]+')
                THEN try_cast(trim(order_item_id) AS INTEGER) END AS order_item_id,
           product_id, seller_id,
           CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_cast(shipping_limit_date AS TIMESTAMP) END AS shipping_limit_ts,
           CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN try_cast(trim(price) AS DECIMAL(12,2)) END AS price,
           CASE WHEN regexp_full_match(trim(freight_value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN try_cast(trim(freight_value) AS DECIMAL(12,2)) END AS freight_value,
           landed_at
    FROM order_lines
)
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_ts, price, freight_value
FROM typed
WHERE order_id IS NOT NULL AND price >= 0
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY landed_at DESC) = 1
