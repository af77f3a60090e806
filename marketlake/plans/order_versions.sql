-- Changed versions of each order: rank the distinct landings, then compare each with the one ranked just before it.
WITH typed AS (
    SELECT DISTINCT order_id, landed_at, customer_id, lower(trim(order_status)) AS order_status,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_cast(order_purchase_timestamp AS TIMESTAMP) END AS purchase_ts,
           CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_cast(order_approved_at AS TIMESTAMP) END AS approved_ts,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_cast(order_delivered_customer_date AS TIMESTAMP) END AS delivered_ts,
           CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_cast(order_estimated_delivery_date AS TIMESTAMP) END AS estimated_delivery_ts
    FROM shop_orders WHERE order_id IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at) AS place FROM typed
),
starts AS (
    SELECT a.* FROM numbered a LEFT JOIN numbered b ON a.order_id = b.order_id AND a.place = b.place + 1
    WHERE b.order_id IS NULL OR (a.customer_id, a.order_status, a.purchase_ts, a.approved_ts, a.delivered_ts, a.estimated_delivery_ts)
          IS DISTINCT FROM (b.customer_id, b.order_status, b.purchase_ts, b.approved_ts, b.delivered_ts, b.estimated_delivery_ts)
)
SELECT order_id, CAST(count(*) OVER earlier AS INTEGER) AS version, customer_id, order_status, purchase_ts, approved_ts,
       delivered_ts, estimated_delivery_ts,
       CAST(date_diff('day', CAST(estimated_delivery_ts AS DATE), CAST(delivered_ts AS DATE)) AS INTEGER) AS delivery_delay_days,
       landed_at AS valid_from, min(landed_at) OVER later AS valid_to, min(landed_at) OVER later IS NULL AS is_current
FROM starts
WINDOW earlier AS (PARTITION BY order_id ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       later AS (PARTITION BY order_id ORDER BY landed_at ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
