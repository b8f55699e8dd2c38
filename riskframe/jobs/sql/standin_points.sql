-- uses: rfm, standin_clusters
, f AS (SELECT account_id, cluster, coalesce(CAST(recency_days AS DOUBLE), 0) AS r, coalesce(CAST(frequency AS DOUBLE), 0) AS f,
               coalesce(monetary_total, 0) AS m FROM standin_clusters),
s AS (SELECT avg(r) AS mr, stddev_pop(r) AS sr, avg(f) AS mf, stddev_pop(f) AS sf, avg(m) AS mm, stddev_pop(m) AS sm FROM f)
SELECT account_id, cluster,
       CASE WHEN sr > 0 THEN (r - mr) / sr ELSE 0 END AS x, CASE WHEN sf > 0 THEN (f - mf) / sf ELSE 0 END AS y,
       CASE WHEN sm > 0 THEN (m - mm) / sm ELSE 0 END AS z
FROM f, s
