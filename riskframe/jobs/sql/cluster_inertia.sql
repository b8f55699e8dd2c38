-- uses: rfm, standin_clusters, standin_points
, c AS (SELECT cluster, count(*) AS n, avg(x) AS cx, avg(y) AS cy, avg(z) AS cz FROM standin_points GROUP BY cluster)
SELECT CAST(c.cluster AS INTEGER) AS cluster, CAST(any_value(n) AS BIGINT) AS size, any_value(cx) AS center_recency,
       any_value(cy) AS center_frequency, any_value(cz) AS center_monetary,
       sum(power(x - cx, 2) + power(y - cy, 2) + power(z - cz, 2)) AS sse
FROM standin_points p JOIN c USING (cluster) GROUP BY c.cluster
