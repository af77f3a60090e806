-- 1 if the carrier pickup came after any line's shipping deadline.
SELECT l.order_id,
       max(CASE WHEN t.carrier_ts IS NOT NULL AND l.shipping_limit_ts IS NOT NULL
                THEN CAST(t.carrier_ts > l.shipping_limit_ts AS INTEGER) END) AS seller_shipped_late
FROM clean_order_lines l JOIN order_timeline t USING (order_id)
GROUP BY 1
