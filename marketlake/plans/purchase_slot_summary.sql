-- Busiest slot, weekend share, night share.
WITH top AS (SELECT weekday, hour FROM weekday_hour_grid ORDER BY orders DESC, weekday, hour LIMIT 1)
SELECT t.weekday AS top_weekday, t.hour AS top_hour,
       CAST(sum(g.orders) FILTER (WHERE g.weekday IN (5, 6)) AS DOUBLE) / sum(g.orders) AS weekend_share,
       CAST(sum(g.orders) FILTER (WHERE g.hour <= 5) AS DOUBLE) / sum(g.orders) AS night_share
FROM weekday_hour_grid g, top t
GROUP BY t.weekday, t.hour
