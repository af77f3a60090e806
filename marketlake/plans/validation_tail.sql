-- Training rows in date order: first 80% fit, the rest validate.
WITH t AS (SELECT order_id, row_number() OVER (ORDER BY date_key, order_id) AS position
           FROM base_features WHERE date_key < DATE '2018-05-01')
SELECT order_id, CAST(position AS BIGINT) AS position,
       CASE WHEN position <= floor(0.8 * (SELECT count(*) FROM t)) THEN 'fit' ELSE 'validate' END AS role
FROM t
