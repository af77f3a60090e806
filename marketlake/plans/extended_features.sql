-- Base features plus the thirteen point-in-time columns.
SELECT b.*, h.seller_past_bad_rate, h.seller_past_late_rate, h.seller_past_reviews, t.seller_tenure_days,
       s.seller_shipped_late, r.state_late_rate_30d, c.purchase_month, c.purchase_dow, c.purchase_hour,
       p.photos_qty, p.description_length, p.weight_g, p.volume_cm3
FROM base_features b
LEFT JOIN seller_history h USING (order_id) LEFT JOIN seller_tenure t USING (order_id)
LEFT JOIN seller_shipped_late s USING (order_id) LEFT JOIN regional_late_rate r USING (order_id)
LEFT JOIN purchase_calendar c USING (order_id) LEFT JOIN product_attributes p USING (order_id)
