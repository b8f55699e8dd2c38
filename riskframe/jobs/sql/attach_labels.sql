-- uses: rfm, standin_clusters, high_risk_cluster, standin_labels
SELECT t.transaction_id, t.account_id, CAST(coalesce(l.is_high_risk, 0) AS INTEGER) AS is_high_risk
FROM typed_ledger t LEFT JOIN standin_labels l ON t.account_id = l.account_id
