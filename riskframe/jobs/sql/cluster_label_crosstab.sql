-- uses: rfm, standin_clusters, high_risk_cluster, standin_labels
SELECT CAST(cluster AS INTEGER) AS cluster, CAST(count(*) FILTER (WHERE is_high_risk = 0) AS BIGINT) AS low_risk,
       CAST(count(*) FILTER (WHERE is_high_risk = 1) AS BIGINT) AS high_risk, CAST(count(*) AS BIGINT) AS total
FROM standin_labels GROUP BY ROLLUP (cluster)
