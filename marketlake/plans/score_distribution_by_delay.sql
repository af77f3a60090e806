-- Share of each score within each delay band, delivered and reviewed orders.
WITH rated AS (
    SELECT CASE WHEN delivery_delay_days <= -7 THEN 1 WHEN delivery_delay_days <= -1 THEN 2
                WHEN delivery_delay_days <= 0 THEN 3 WHEN delivery_delay_days <= 3 THEN 4
                WHEN delivery_delay_days <= 7 THEN 5 WHEN delivery_delay_days <= 14 THEN 6 ELSE 7 END AS band,
           review_score
    FROM fact_orders
    WHERE order_status = 'delivered' AND delivery_delay_days IS NOT NULL AND review_score IS NOT NULL
), bands AS (SELECT band, count(*) AS band_orders FROM rated GROUP BY 1),
cells AS (SELECT band, band_orders, CAST(s AS INTEGER) AS review_score FROM bands, range(1, 6) t(s)),
counts AS (SELECT band, review_score, count(*) AS n FROM rated GROUP BY 1, 2)
SELECT c.band, c.review_score, coalesce(n.n, 0) / c.band_orders AS share, CAST(c.band_orders AS BIGINT) AS band_orders
FROM cells c LEFT JOIN counts n USING (band, review_score)
