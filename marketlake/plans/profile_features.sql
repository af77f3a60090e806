-- Null fraction, mean, min and max of the thirteen added columns.
SELECT 'seller_past_bad_rate' AS column_name, round(avg(CASE WHEN seller_past_bad_rate IS NULL THEN 1.0 ELSE 0.0 END), 4) AS null_fraction,
       round(avg(CAST(seller_past_bad_rate AS DOUBLE)), 3) AS mean, CAST(min(seller_past_bad_rate) AS DOUBLE) AS min, CAST(max(seller_past_bad_rate) AS DOUBLE) AS max
FROM extended_features
UNION ALL
SELECT 'seller_past_late_rate' AS column_name, round(avg(CASE WHEN seller_past_late_rate IS NULL THEN 1.0 ELSE 0.0 END), 4) AS null_fraction,
       round(avg(CAST(seller_past_late_rate AS DOUBLE)), 3) AS mean, CAST(min(seller_past_late_rate) AS DOUBLE) AS min, CAST(max(seller_past_late_rate) AS DOUBLE) AS max
FROM extended_features
UNION ALL
SELECT 'seller_past_reviews' AS column_name, round(avg(CASE WHEN seller_past_reviews IS NULL THEN 1.0 ELSE 0.0 END), 4) AS null_fraction,
       round(avg(CAST(seller_past_reviews AS DOUBLE)), 3) AS mean, CAST(min(seller_past_reviews) AS DOUBLE) AS min, CAST(max(seller_past_reviews) AS DOUBLE) AS max
FROM extended_features
UNION ALL
SELECT 'seller_tenure_days' AS column_name, round(avg(CASE WHEN seller_tenure_days IS NULL THEN 1.0 ELSE 0.0 END), 4) AS null_fraction,
       round(avg(CAST(seller_tenure_days AS DOUBLE)), 3) AS mean, CAST(min(seller_tenure_days) AS DOUBLE) AS min, CAST(max(seller_tenure_days) AS DOUBLE) AS max
FROM extended_features
UNION ALL
SELECT 'seller_shipped_late' AS column_name, round(avg(CASE WHEN seller_shipped_late IS NULL THEN 1.0 ELSE 0.0 END), 4) AS null_fraction,
       round(avg(CAST(seller_shipped_late AS DOUBLE)), 3) AS mean, CAST(min(seller_shipped_late) AS DOUBLE) AS min, CAST(max(seller_shipped_late) AS DOUBLE) AS max
FROM extended_features
UNION ALL
SELECT 'state_late_rate_30d' AS column_name, round(avg(CASE WHEN state_late_rate_30d IS NULL THEN 1.0 ELSE 0.0 END), 4) AS null_fraction,
       round(avg(CAST(state_late_rate_30d AS DOUBLE)), 3) AS mean, CAST(min(state_late_rate_30d) AS DOUBLE) AS min, CAST(max(state_late_rate_30d) AS DOUBLE) AS max
FROM extended_features
UNION ALL
SELECT 'purchase_month' AS column_name, round(avg(CASE WHEN purchase_month IS NULL THEN 1.0 ELSE 0.0 END), 4) AS null_fraction,
       round(avg(CAST(purchase_month AS DOUBLE)), 3) AS mean, CAST(min(purchase_month) AS DOUBLE) AS min, CAST(max(purchase_month) AS DOUBLE) AS max
FROM extended_features
UNION ALL
SELECT 'purchase_dow' AS column_name, round(avg(CASE WHEN purchase_dow IS NULL THEN 1.0 ELSE 0.0 END), 4) AS null_fraction,
       round(avg(CAST(purchase_dow AS DOUBLE)), 3) AS mean, CAST(min(purchase_dow) AS DOUBLE) AS min, CAST(max(purchase_dow) AS DOUBLE) AS max
FROM extended_features
UNION ALL
SELECT 'purchase_hour' AS column_name, round(avg(CASE WHEN purchase_hour IS NULL THEN 1.0 ELSE 0.0 END), 4) AS null_fraction,
       round(avg(CAST(purchase_hour AS DOUBLE)), 3) AS mean, CAST(min(purchase_hour) AS DOUBLE) AS min, CAST(max(purchase_hour) AS DOUBLE) AS max
FROM extended_features
UNION ALL
SELECT 'photos_qty' AS column_name, round(avg(CASE WHEN photos_qty IS NULL THEN 1.0 ELSE 0.0 END), 4) AS null_fraction,
       round(avg(CAST(photos_qty AS DOUBLE)), 3) AS mean, CAST(min(photos_qty) AS DOUBLE) AS min, CAST(max(photos_qty) AS DOUBLE) AS max
FROM extended_features
UNION ALL
SELECT 'description_length' AS column_name, round(avg(CASE WHEN description_length IS NULL THEN 1.0 ELSE 0.0 END), 4) AS null_fraction,
       round(avg(CAST(description_length AS DOUBLE)), 3) AS mean, CAST(min(description_length) AS DOUBLE) AS min, CAST(max(description_length) AS DOUBLE) AS max
FROM extended_features
UNION ALL
SELECT 'weight_g' AS column_name, round(avg(CASE WHEN weight_g IS NULL THEN 1.0 ELSE 0.0 END), 4) AS null_fraction,
       round(avg(CAST(weight_g AS DOUBLE)), 3) AS mean, CAST(min(weight_g) AS DOUBLE) AS min, CAST(max(weight_g) AS DOUBLE) AS max
FROM extended_features
UNION ALL
SELECT 'volume_cm3' AS column_name, round(avg(CASE WHEN volume_cm3 IS NULL THEN 1.0 ELSE 0.0 END), 4) AS null_fraction,
       round(avg(CAST(volume_cm3 AS DOUBLE)), 3) AS mean, CAST(min(volume_cm3) AS DOUBLE) AS min, CAST(max(volume_cm3) AS DOUBLE) AS max
FROM extended_features
