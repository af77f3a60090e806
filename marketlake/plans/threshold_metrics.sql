-- Alerts, precision, recall and F1 of test rows scored by delivery delay, at 0.5 and the best-F1 threshold.
WITH s AS (SELECT label, CAST(delivery_delay_days AS DOUBLE) AS score FROM base_features
           WHERE date_key >= DATE '2018-05-01'),
t AS (SELECT 0.5 AS threshold UNION ALL SELECT threshold FROM best_f1_threshold),
c AS (SELECT t.threshold, count(*) FILTER (WHERE s.score >= t.threshold) AS alerts,
             count(*) FILTER (WHERE s.score >= t.threshold AND s.label = 1) AS tp,
             count(*) FILTER (WHERE s.label = 1) AS p
      FROM t, s GROUP BY t.threshold),
m AS (SELECT threshold, alerts, CASE WHEN alerts > 0 THEN tp / alerts ELSE 0.0 END AS precision,
             CASE WHEN p > 0 THEN tp / p END AS recall FROM c)
SELECT CAST(threshold AS DOUBLE) AS threshold, CAST(alerts AS BIGINT) AS alerts, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM m
