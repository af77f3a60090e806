-- Month, weekday (Sunday = 1) and hour of purchase.
SELECT b.order_id, CAST(month(o.purchase_ts) AS INTEGER) AS purchase_month,
       CAST(dayofweek(o.purchase_ts) + 1 AS INTEGER) AS purchase_dow, CAST(hour(o.purchase_ts) AS INTEGER) AS purchase_hour
FROM base_features b JOIN clean_orders o USING (order_id)
