-- One row per delivered, reviewed order with its base features and label.
WITH main AS (
    SELECT s.order_id, s.seller_id, p.category FROM fact_sales s JOIN dim_product p USING (product_id)
    QUALIFY row_number() OVER (PARTITION BY s.order_id ORDER BY s.price DESC, s.order_item_id DESC) = 1
)
SELECT f.order_id, f.date_key, f.order_value, f.freight_value,
       CAST(round(CASE WHEN f.order_value <> 0 THEN CAST(f.freight_value AS DECIMAL(38,10)) / f.order_value END, 3) AS DOUBLE)
           AS freight_ratio,
       f.items_qty, f.sellers_qty, f.max_installments, f.main_payment_type,
       CAST(date_diff('day', CAST(o.purchase_ts AS DATE), CAST(o.estimated_delivery_ts AS DATE)) AS INTEGER) AS promised_days,
       f.delivery_days, f.delivery_delay_days, m.category AS main_category,
       b.state AS customer_state, d.state AS seller_state,
       CAST(b.state = d.state AS INTEGER) AS same_state,
       round(2 * 6371 * asin(CASE WHEN h.a > 1 THEN 1.0 ELSE h.a END), 1) AS distance_km,
       CAST(coalesce(f.is_bad_review, false) AS INTEGER) AS label
FROM fact_orders f
JOIN clean_orders o USING (order_id)
JOIN clean_buyers b ON b.customer_id = o.customer_id
LEFT JOIN geo_centroids g ON g.zip_prefix = b.zip_prefix
JOIN main m ON m.order_id = f.order_id
JOIN dim_seller d ON d.seller_id = m.seller_id,
LATERAL (SELECT sqrt(pow(sin(radians(d.lat - g.lat) / 2), 2)
                     + cos(radians(g.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lng - g.lng) / 2), 2)) AS a) h
WHERE f.order_status = 'delivered' AND f.review_score IS NOT NULL AND f.delivery_days IS NOT NULL
