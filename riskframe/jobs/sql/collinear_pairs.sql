, pairs(col_a, col_b, a, b) AS (
    SELECT 'amount', 'value', amount, "value" FROM typed_ledger
    UNION ALL SELECT 'amount', 'fraud_result', amount, fraud_result FROM typed_ledger
    UNION ALL SELECT 'value', 'fraud_result', "value", fraud_result FROM typed_ledger),
m AS (
    SELECT col_a, col_b,
           covar_samp(a, b) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS cv,
           stddev_samp(a) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS sa,
           stddev_samp(b) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS sb
    FROM pairs GROUP BY col_a, col_b)
SELECT col_a, col_b, cv / (sa * sb) AS r FROM m WHERE sa > 0 AND sb > 0 AND abs(cv / (sa * sb)) > 0.7
