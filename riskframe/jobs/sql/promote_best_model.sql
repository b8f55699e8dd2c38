-- uses: classification_metrics, roc_auc, model_leaderboard
, d AS (SELECT DISTINCT * FROM model_runs),
w AS (SELECT run_id, model_name, roc_auc FROM model_leaderboard WHERE is_best)
SELECT w.model_name, w.run_id, CAST(coalesce((SELECT max(version) FROM d WHERE d.model_name = w.model_name), 0) + 1 AS INTEGER) AS version,
       'Production' AS stage, (SELECT any_value(artifact_path) FROM d WHERE d.run_id = w.run_id) AS artifact_path, w.roc_auc
FROM w
