-- Main product's photos, description length, weight and volume.
SELECT b.order_id, p.photos_qty, p.description_length, p.weight_g, p.volume_cm3
FROM base_features b LEFT JOIN main_item m USING (order_id) LEFT JOIN dim_product p ON p.product_id = m.product_id
