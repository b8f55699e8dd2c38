-- uses: rfm, standin_clusters
, per AS (SELECT cluster, count(*) AS customers, avg(frequency) AS mf, avg(monetary_total) AS mm FROM standin_clusters GROUP BY cluster),
sc AS (
    SELECT *, (CASE WHEN max(mf) OVER () > min(mf) OVER () THEN (mf - min(mf) OVER ()) / (max(mf) OVER () - min(mf) OVER ()) ELSE 0 END)
            + (CASE WHEN max(mm) OVER () > min(mm) OVER () THEN (mm - min(mm) OVER ()) / (max(mm) OVER () - min(mm) OVER ()) ELSE 0 END) AS score
    FROM per)
SELECT CAST(cluster AS INTEGER) AS cluster, CAST(customers AS BIGINT) AS customers, mf AS mean_frequency, mm AS mean_monetary_total, score,
       row_number() OVER (ORDER BY score, cluster) = 1 AS is_high_risk
FROM sc
