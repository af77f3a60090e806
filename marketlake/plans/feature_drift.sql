-- Population stability index per feature and month against the training period.
WITH numbers AS (
    SELECT order_id, date_key, feature, value FROM (
        SELECT order_id, date_key, CAST(COLUMNS(['order_value', 'freight_value', 'freight_ratio', 'items_qty', 'sellers_qty',
            'max_installments', 'promised_days', 'delivery_days', 'delivery_delay_days', 'same_state', 'distance_km']) AS DOUBLE)
        FROM base_features)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (* EXCLUDE (order_id, date_key)))
),
deciles AS (
    SELECT feature, list_distinct(quantile_disc(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS edges
    FROM numbers WHERE date_key < DATE '2018-05-01' AND value IS NOT NULL GROUP BY feature
),
texts AS (
    SELECT feature, date_key, band FROM (
        SELECT order_id, date_key, main_payment_type, main_category, customer_state, seller_state FROM base_features)
    UNPIVOT INCLUDE NULLS (band FOR feature IN (main_payment_type, main_category, customer_state, seller_state))
),
bands AS (
    SELECT feature, date_key, CASE WHEN value IS NULL THEN 'none' ELSE 'b' || len(list_filter(edges, lambda e: e < value)) END AS band
    FROM numbers JOIN deciles USING (feature)
    UNION ALL
    SELECT feature, date_key, coalesce('b' || band, 'none') FROM texts
),
months AS (
    SELECT feature, CAST(date_trunc('month', date_key) AS DATE) AS month, count(*) AS rows
    FROM bands WHERE date_key >= DATE '2018-05-01' GROUP BY ALL
),
shares AS (
    SELECT m.feature, m.month, m.rows, d.band,
           greatest(0.0001, (SELECT count(*) FROM bands b WHERE b.feature = m.feature AND b.band = d.band AND b.date_key < DATE '2018-05-01')
                    / (SELECT count(*) FROM base_features WHERE date_key < DATE '2018-05-01')) AS p,
           greatest(0.0001, (SELECT count(*) FROM bands b WHERE b.feature = m.feature AND b.band = d.band
                             AND date_trunc('month', b.date_key) = m.month) / m.rows) AS q
    FROM months m JOIN (SELECT DISTINCT feature, band FROM bands) d USING (feature)
)
-- a band in neither period has p = q and adds nothing
SELECT feature, month, rows, sum((q - p) * ln(q / p)) AS psi FROM shares GROUP BY ALL
