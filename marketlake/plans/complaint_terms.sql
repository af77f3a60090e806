-- Complaints that hold a term, for orders with several items and with one.
WITH complaints AS (
    SELECT r.order_id, f.items_qty > 1 AS multi,
           list_distinct(regexp_extract_all(translate(lower(r.comment_message), 'áàâãäéèêëíìîïóòôõöúùûüç', 'aaaaaeeeeiiiiooooouuuuc'),
                                            '[a-z0-9]+')) AS terms
    FROM clean_reviews r JOIN fact_orders f USING (order_id)
    WHERE r.review_score <= 2 AND r.comment_message IS NOT NULL AND f.items_qty IS NOT NULL
),
held AS (SELECT unnest(terms) AS term, multi FROM complaints),
sizes AS (SELECT count(*) FILTER (WHERE multi) AS m, count(*) FILTER (WHERE NOT multi) AS s FROM complaints)
SELECT term, count(*) FILTER (WHERE multi) AS multi_complaints, count(*) FILTER (WHERE NOT multi) AS single_complaints,
       count(*) FILTER (WHERE multi) / nullif(any_value(m), 0) AS multi_share,
       count(*) FILTER (WHERE NOT multi) / nullif(any_value(s), 0) AS single_share,
       multi_share - single_share AS share_gap
FROM held, sizes GROUP BY term
