-- Typed, deduplicated orders: newest landing per order_id.
SELECT order_id, customer_id,
       lower(trim(order_status)) AS order_status,
       CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_cast(order_purchase_timestamp AS TIMESTAMP) END AS purchase_ts,
       CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_cast(order_approved_at AS TIMESTAMP) END AS approved_ts,
       CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_cast(order_delivered_customer_date AS TIMESTAMP) END AS delivered_ts,
       CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_cast(order_estimated_delivery_date AS TIMESTAMP) END AS estimated_delivery_ts,
       CAST(date_diff('day', CAST(estimated_delivery_ts AS DATE), CAST(delivered_ts AS DATE)) AS INTEGER)
           AS delivery_delay_days
FROM shop_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC) = 1
