-- uses: rfm, standin_clusters, standin_points
, c AS (SELECT cluster, avg(x) AS cx, avg(y) AS cy, avg(z) AS cz FROM standin_points GROUP BY cluster),
s AS (SELECT cluster, avg(sqrt(power(x - cx, 2) + power(y - cy, 2) + power(z - cz, 2))) AS s
      FROM standin_points JOIN c USING (cluster) GROUP BY cluster),
cs AS (SELECT * FROM c JOIN s USING (cluster)),
r AS (
    SELECT a.cluster, max(CASE WHEN sqrt(power(a.cx - b.cx, 2) + power(a.cy - b.cy, 2) + power(a.cz - b.cz, 2)) = 0 THEN 0
                               ELSE (a.s + b.s) / sqrt(power(a.cx - b.cx, 2) + power(a.cy - b.cy, 2) + power(a.cz - b.cz, 2)) END) AS worst
    FROM cs a JOIN cs b ON a.cluster <> b.cluster GROUP BY a.cluster)
SELECT CASE WHEN (SELECT count(*) FROM c) >= 2 THEN (SELECT avg(worst) FROM r) END AS davies_bouldin
