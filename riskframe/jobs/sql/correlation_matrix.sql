, cols(col_a, col_b, a, b) AS (
    SELECT 'amount', 'amount', amount, amount FROM typed_ledger
    UNION ALL SELECT 'amount', 'value', amount, "value" FROM typed_ledger
    UNION ALL SELECT 'amount', 'fraud_result', amount, fraud_result FROM typed_ledger
    UNION ALL SELECT 'value', 'amount', "value", amount FROM typed_ledger
    UNION ALL SELECT 'value', 'value', "value", "value" FROM typed_ledger
    UNION ALL SELECT 'value', 'fraud_result', "value", fraud_result FROM typed_ledger
    UNION ALL SELECT 'fraud_result', 'amount', fraud_result, amount FROM typed_ledger
    UNION ALL SELECT 'fraud_result', 'value', fraud_result, "value" FROM typed_ledger
    UNION ALL SELECT 'fraud_result', 'fraud_result', fraud_result, fraud_result FROM typed_ledger),
m AS (
    SELECT col_a, col_b,
           covar_samp(a, b) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS cv,
           stddev_samp(a) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS sa,
           stddev_samp(b) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS sb
    FROM cols GROUP BY col_a, col_b)
SELECT col_a, col_b,
       CASE WHEN sa > 0 AND sb > 0 THEN (CASE WHEN col_a = col_b THEN 1.0 ELSE cv / (sa * sb) END) END AS r
FROM m
