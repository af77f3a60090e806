-- Main seller's history strictly before delivery, by a plain inequality join over the seller's other orders.
WITH probes AS (
    SELECT b.order_id, m.seller_id, t.delivered_ts AS t
    FROM base_features b JOIN main_item m USING (order_id) JOIN order_timeline t USING (order_id)
), pairs AS (SELECT DISTINCT seller_id, order_id FROM clean_order_lines WHERE seller_id IS NOT NULL),
hist AS (
    SELECT p.order_id,
           count(*) FILTER (WHERE r.answered_ts < p.t) AS past_reviews,
           count(*) FILTER (WHERE r.answered_ts < p.t AND r.review_score <= 2) AS past_bad,
           count(*) FILTER (WHERE tl.delivered_ts < p.t AND tl.is_late IS NOT NULL) AS past_deliveries,
           count(*) FILTER (WHERE tl.delivered_ts < p.t AND tl.is_late) AS past_late
    FROM probes p
    JOIN pairs q ON q.seller_id = p.seller_id AND q.order_id <> p.order_id
    JOIN order_timeline tl ON tl.order_id = q.order_id
    LEFT JOIN clean_reviews r ON r.order_id = q.order_id
    GROUP BY p.order_id
)
SELECT p.order_id, p.seller_id, CAST(coalesce(h.past_reviews, 0) AS BIGINT) AS seller_past_reviews,
       (coalesce(h.past_bad, 0) + 10 * pr.prior_bad) / (coalesce(h.past_reviews, 0) + 10) AS seller_past_bad_rate,
       (coalesce(h.past_late, 0) + 10 * pr.prior_late) / (coalesce(h.past_deliveries, 0) + 10) AS seller_past_late_rate
FROM probes p LEFT JOIN hist h USING (order_id), training_priors pr
