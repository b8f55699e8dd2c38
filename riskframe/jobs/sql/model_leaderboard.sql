-- uses: classification_metrics, roc_auc
SELECT r.run_id, r.model_name, coalesce(m.accuracy, 0) AS accuracy, coalesce(m."precision", 0) AS "precision",
       coalesce(m.recall, 0) AS recall, coalesce(m.f1, 0) AS f1, r.roc_auc,
       CAST(row_number() OVER (ORDER BY r.roc_auc DESC NULLS LAST,
            CASE r.model_name WHEN 'logistic_regression' THEN 0 WHEN 'random_forest' THEN 1 WHEN 'xgboost' THEN 2 ELSE 3 END,
            r.run_id) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY r.roc_auc DESC NULLS LAST,
            CASE r.model_name WHEN 'logistic_regression' THEN 0 WHEN 'random_forest' THEN 1 WHEN 'xgboost' THEN 2 ELSE 3 END,
            r.run_id) = 1 AS is_best
FROM roc_auc r LEFT JOIN classification_metrics m USING (run_id)
