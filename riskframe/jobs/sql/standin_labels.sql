-- uses: rfm, standin_clusters, high_risk_cluster
SELECT s.account_id, s.cluster, CAST(h.is_high_risk AS INTEGER) AS is_high_risk, s.recency_days, s.frequency, s.monetary_total
FROM standin_clusters s JOIN high_risk_cluster h USING (cluster)
