-- Three expanding temporal folds over the training rows.
WITH t AS (SELECT order_id, row_number() OVER (ORDER BY date_key, order_id) AS position
           FROM base_features WHERE date_key < DATE '2018-05-01'),
n AS (SELECT count(*) AS n, floor(count(*) / 4) AS b FROM t),
f AS (SELECT CAST(fold AS INTEGER) AS fold FROM range(1, 4) r(fold))
SELECT f.fold, t.order_id,
       CASE WHEN t.position < n.n - (3 - f.fold + 1) * n.b + 1 THEN 'train' ELSE 'validate' END AS role
FROM t, n, f
WHERE t.position <= n.n - (3 - f.fold) * n.b
