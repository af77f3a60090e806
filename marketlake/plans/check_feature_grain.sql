-- Extended rows equal base rows and distinct orders.
SELECT CAST((SELECT count(*) FROM base_features) AS BIGINT) AS base_rows, CAST(count(*) AS BIGINT) AS extended_rows,
       CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_orders,
       (SELECT count(*) FROM base_features) = count(*) AND count(*) = count(DISTINCT order_id) AS passed
FROM extended_features
