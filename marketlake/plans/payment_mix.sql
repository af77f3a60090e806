-- Share of the amount paid per payment type.
SELECT payment_type, CAST(sum(payment_value) AS DECIMAL(22,2)) AS amount,
       CAST(sum(payment_value) AS DOUBLE) / CAST((SELECT sum(payment_value) FROM fact_payments) AS DOUBLE) AS share
FROM fact_payments GROUP BY 1
