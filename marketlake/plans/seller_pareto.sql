-- Cumulative GMV share by seller rank.
WITH kept AS (SELECT seller_id, state, gmv FROM kpi_sellers WHERE gmv > 0),
ranked AS (
    SELECT seller_id, state, row_number() OVER w AS rank, sum(gmv) OVER w AS cum
    FROM kept WINDOW w AS (ORDER BY gmv DESC, seller_id, state ROWS UNBOUNDED PRECEDING)
)
SELECT seller_id, state, CAST(rank AS BIGINT) AS rank,
       CAST(rank AS DOUBLE) / (SELECT count(*) FROM kept) AS pct_sellers,
       CAST(cum AS DOUBLE) / CAST((SELECT sum(gmv) FROM kept) AS DOUBLE) AS pct_gmv
FROM ranked
