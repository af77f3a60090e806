-- Share of 1-2 star reviews on time against 15+ days late.
SELECT avg(CASE WHEN review_score <= 2 THEN 1.0 ELSE 0.0 END) FILTER (WHERE delivery_delay_days <= 0) AS bad_share_on_time,
       avg(CASE WHEN review_score <= 2 THEN 1.0 ELSE 0.0 END) FILTER (WHERE delivery_delay_days >= 15) AS bad_share_very_late
FROM fact_orders
WHERE order_status = 'delivered' AND delivery_delay_days IS NOT NULL AND review_score IS NOT NULL
