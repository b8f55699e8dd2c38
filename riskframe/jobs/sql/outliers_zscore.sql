, cols AS (
    SELECT 'amount' AS column_name, amount AS x FROM typed_ledger
    UNION ALL SELECT 'value', "value" FROM typed_ledger
    UNION ALL SELECT 'fraud_result', CAST(fraud_result AS DOUBLE) FROM typed_ledger),
s AS (SELECT column_name, avg(x) AS mean, stddev_samp(x) AS std, count(*) AS rows FROM cols GROUP BY column_name)
SELECT s.column_name, mean, std,
       CAST(count(*) FILTER (WHERE std > 0 AND abs(x - mean) / std > 3) AS BIGINT) AS outlier_count,
       100.0 * count(*) FILTER (WHERE std > 0 AND abs(x - mean) / std > 3) / any_value(rows) AS outlier_pct
FROM s JOIN cols USING (column_name) GROUP BY s.column_name, mean, std
