-- Bad-review rate per distance quintile with exact interpolated edges.
WITH e AS (
    SELECT quantile_cont(distance_km, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q FROM base_features
), b AS (
    SELECT f.label,
           CASE WHEN f.distance_km <= e.q[2] THEN 1 WHEN f.distance_km <= e.q[3] THEN 2
                WHEN f.distance_km <= e.q[4] THEN 3 WHEN f.distance_km <= e.q[5] THEN 4 ELSE 5 END AS bucket
    FROM base_features f, e WHERE f.distance_km IS NOT NULL
)
SELECT CAST(b.bucket AS INTEGER) AS bucket, any_value(e.q[b.bucket]) AS lower_km, any_value(e.q[b.bucket + 1]) AS upper_km,
       CAST(count(*) AS BIGINT) AS orders, avg(b.label) AS bad_rate,
       (SELECT avg(label) FROM base_features) AS overall_bad_rate
FROM b, e GROUP BY b.bucket
