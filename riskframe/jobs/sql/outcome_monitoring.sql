, t AS (
    SELECT transaction_id, strftime(transaction_start_time, '%Y-%m') AS month, fraud_result FROM typed_ledger
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) = 1),
s AS (
    SELECT run_id, model_name, label, score, coalesce(month, 'Unknown') AS month, coalesce(fraud_result = 1, false) AS fraud
    FROM holdout_scores LEFT JOIN t USING (transaction_id) WHERE score IS NOT NULL),
pairs AS (
    SELECT p.run_id, p.month, avg(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS roc_auc
    FROM s p JOIN s n ON p.run_id = n.run_id AND p.month = n.month AND p.label = 1 AND n.label = 0 GROUP BY p.run_id, p.month),
c AS (
    SELECT run_id, month, any_value(model_name) AS model_name, count(*) AS scored, count(*) FILTER (WHERE score >= 0.5) AS high_risk,
           count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS hits, count(*) FILTER (WHERE label = 1) AS positives,
           count(*) FILTER (WHERE fraud) AS frauds, count(*) FILTER (WHERE fraud AND score >= 0.5) AS frauds_flagged
    FROM s GROUP BY run_id, month)
SELECT run_id, month, model_name, scored, high_risk, coalesce(hits / nullif(high_risk, 0), 0) AS "precision",
       coalesce(hits / nullif(positives, 0), 0) AS recall, roc_auc, frauds, frauds_flagged
FROM c LEFT JOIN pairs USING (run_id, month)
