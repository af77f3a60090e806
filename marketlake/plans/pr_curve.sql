-- Precision and recall at every distinct score of the validate rows (score = delivery delay).
WITH s AS (SELECT v.order_id, b.label, CAST(b.delivery_delay_days AS DOUBLE) AS score
           FROM validation_tail v JOIN base_features b USING (order_id) WHERE v.role = 'validate'),
d AS (SELECT score, sum(label) AS pos, count(*) AS n FROM s GROUP BY 1),
c AS (SELECT score, sum(pos) OVER w AS cum_pos, sum(n) OVER w AS cum_n FROM d
      WINDOW w AS (ORDER BY score DESC ROWS UNBOUNDED PRECEDING))
SELECT score AS threshold, CAST(cum_n AS BIGINT) AS alerts, CAST(cum_pos AS BIGINT) AS true_alerts,
       cum_pos / cum_n AS precision,
       CASE WHEN (SELECT sum(label) FROM s) > 0 THEN cum_pos / (SELECT sum(label) FROM s) END AS recall
FROM c
