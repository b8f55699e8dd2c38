-- uses: structure_check, type_check, missing_values, duplicate_rows, outliers_iqr, class_distribution, collinear_pairs
SELECT 'structure' AS check_name, 'table' AS subject, 'row_count' AS metric, CAST(row_count AS DOUBLE) AS "value",
       CASE WHEN ok THEN 'ok' ELSE 'fail' END AS status FROM structure_check
UNION ALL SELECT 'structure', 'table', 'missing_columns', CAST(len(missing_columns) AS DOUBLE), CASE WHEN ok THEN 'ok' ELSE 'fail' END FROM structure_check
UNION ALL SELECT 'types', column_name, 'matches', CASE WHEN matches THEN 1.0 ELSE 0.0 END, CASE WHEN matches THEN 'ok' ELSE 'warn' END FROM type_check
UNION ALL SELECT 'missing', column_name, 'null_count', CAST(null_count AS DOUBLE), 'ok' FROM missing_values
UNION ALL SELECT 'missing', column_name, 'null_pct', null_pct, CASE WHEN null_pct > 50 THEN 'warn' ELSE 'ok' END FROM missing_values
UNION ALL SELECT 'duplicates', 'table', 'duplicate_members', CAST(duplicate_members AS DOUBLE), 'ok' FROM duplicate_rows WHERE subset = 'all'
UNION ALL SELECT 'outliers_iqr', column_name, 'outlier_count', CAST(outlier_count AS DOUBLE), 'ok' FROM outliers_iqr
UNION ALL SELECT 'outliers_iqr', column_name, 'outlier_pct', outlier_pct, 'ok' FROM outliers_iqr
UNION ALL SELECT 'class_balance', CAST(class_value AS VARCHAR), 'count', CAST(count AS DOUBLE), CASE WHEN warn THEN 'warn' ELSE 'ok' END FROM class_distribution
UNION ALL SELECT 'class_balance', CAST(class_value AS VARCHAR), 'share', share, CASE WHEN warn THEN 'warn' ELSE 'ok' END FROM class_distribution
UNION ALL SELECT 'collinearity', col_a || '|' || col_b, 'r', r, 'warn' FROM collinear_pairs
