-- Outcome shares per threshold, label and alert for test rows scored by delivery delay.
WITH s AS (SELECT label, CAST(delivery_delay_days AS DOUBLE) AS score FROM base_features
           WHERE date_key >= DATE '2018-05-01'),
t AS (SELECT 0.5 AS threshold UNION ALL SELECT threshold FROM best_f1_threshold),
cells AS (SELECT t.threshold, CAST(l AS INTEGER) AS label, a AS alert FROM t, range(2) r(l), (VALUES (false), (true)) v(a)),
n AS (SELECT t.threshold, s.label, s.score >= t.threshold AS alert, count(*) AS rows FROM t, s GROUP BY 1, 2, 3),
f AS (SELECT c.threshold, c.label, c.alert, coalesce(n.rows, 0) AS rows
      FROM cells c LEFT JOIN n ON n.threshold = c.threshold AND n.label = c.label AND n.alert = c.alert)
SELECT CAST(threshold AS DOUBLE) AS threshold, label, alert, CAST(rows AS BIGINT) AS rows,
       CASE WHEN sum(rows) OVER (PARTITION BY threshold, label) > 0
            THEN rows / sum(rows) OVER (PARTITION BY threshold, label) ELSE 0.0 END AS share
FROM f
