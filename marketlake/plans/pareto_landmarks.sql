-- GMV share of the top 1%, 10%, 20% of sellers, and the seller share that reaches half of GMV.
WITH n AS (SELECT count(*) AS n FROM seller_pareto)
SELECT 'top_1pct' AS landmark, (SELECT pct_gmv FROM seller_pareto, n WHERE rank = ceil(n.n * 0.01)) AS value
UNION ALL SELECT 'top_10pct', (SELECT pct_gmv FROM seller_pareto, n WHERE rank = ceil(n.n * 0.10))
UNION ALL SELECT 'top_20pct', (SELECT pct_gmv FROM seller_pareto, n WHERE rank = ceil(n.n * 0.20))
UNION ALL SELECT 'half_gmv', (SELECT min(pct_sellers) FROM seller_pareto WHERE pct_gmv >= 0.5)
