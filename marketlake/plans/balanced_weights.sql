-- Class-balancing weight of each training row.
WITH t AS (SELECT order_id, label FROM base_features WHERE date_key < DATE '2018-05-01'),
c AS (SELECT label, count(*) AS c FROM t GROUP BY 1)
SELECT t.order_id, t.label, CAST((SELECT count(*) FROM t) AS DOUBLE) / (2 * c.c) AS weight
FROM t JOIN c USING (label)
