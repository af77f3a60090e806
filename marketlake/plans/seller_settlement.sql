-- Settlement per seller and month; each line looks up its seller's latest terms on the purchase date.
WITH terms AS (
    SELECT seller_id, try_cast(valid_from AS DATE) AS starts, try_cast(commission_pct AS DECIMAL(7,2)) AS pct,
           try_cast(line_fee AS DECIMAL(12,2)) AS fee
    FROM seller_terms
    WHERE seller_id IS NOT NULL AND starts IS NOT NULL AND pct IS NOT NULL AND fee IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seller_id, starts ORDER BY landed_at DESC) = 1
),
sold AS (
    SELECT l.seller_id, date_trunc('month', o.delivered_ts) AS month, l.price, coalesce(l.freight_value, 0) AS freight, t.pct, t.fee
    FROM clean_order_lines l JOIN clean_orders o USING (order_id)
    ASOF LEFT JOIN terms t ON l.seller_id = t.seller_id AND CAST(o.purchase_ts AS DATE) >= t.starts
    WHERE o.order_status = 'delivered' AND o.delivered_ts IS NOT NULL
),
parts AS (
    SELECT seller_id, month, CAST(pct IS NOT NULL AS INT) AS lines, CAST(pct IS NULL AS INT) AS unpriced,
           CASE WHEN pct IS NULL THEN 0 ELSE price + freight END AS gross,
           coalesce(CAST(floor(price * pct + 0.5) AS DECIMAL(20,2)) / 100, 0) AS commission, coalesce(fee, 0) AS fees, 0 AS paid
    FROM sold
    UNION ALL
    SELECT seller_id, try_cast(settlement_month || '-01' AS DATE), 0, 0, 0, 0, 0, amount
    FROM (SELECT *, try_cast(payout_amount AS DECIMAL(12,2)) AS amount FROM seller_payouts
          WHERE amount IS NOT NULL AND try_cast(settlement_month || '-01' AS DATE) IS NOT NULL AND payout_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY payout_id ORDER BY landed_at DESC) = 1)
    WHERE lower(trim(payout_status)) = 'paid'
)
SELECT seller_id, CAST(month AS DATE) AS month, CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(unpriced) AS BIGINT) AS unpriced_lines,
       round(sum(gross), 2) AS gross, round(sum(commission), 2) AS commission, round(sum(fees), 2) AS fees,
       round(sum(gross - commission - fees), 2) AS due, round(sum(paid), 2) AS paid,
       round(sum(gross - commission - fees - paid), 2) AS balance
FROM parts GROUP BY ALL
