-- Mean review per right-closed delivery-delay band.
SELECT CASE WHEN delivery_delay_days <= -7 THEN 1 WHEN delivery_delay_days <= -1 THEN 2
            WHEN delivery_delay_days <= 0 THEN 3 WHEN delivery_delay_days <= 3 THEN 4
            WHEN delivery_delay_days <= 7 THEN 5 WHEN delivery_delay_days <= 14 THEN 6 ELSE 7 END AS band,
       CAST(count(*) AS BIGINT) AS orders, avg(review_score) AS avg_review
FROM fact_orders
WHERE delivery_delay_days IS NOT NULL AND review_score IS NOT NULL
GROUP BY 1
