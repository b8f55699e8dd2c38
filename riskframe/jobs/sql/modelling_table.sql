-- uses: rfm, standin_clusters, high_risk_cluster, standin_labels
SELECT t.transaction_id, CAST(coalesce(l.is_high_risk, 0) AS INTEGER) AS is_high_risk,
       coalesce(t.amount, 0.0) AS amount, coalesce(t."value", 0.0) AS "value",
       coalesce(CAST(l.recency_days AS DOUBLE), 0.0) AS recency_days, coalesce(CAST(l.frequency AS DOUBLE), 0.0) AS frequency,
       coalesce(l.monetary_total, 0.0) AS monetary_total
FROM typed_ledger t LEFT JOIN standin_labels l ON t.account_id = l.account_id
