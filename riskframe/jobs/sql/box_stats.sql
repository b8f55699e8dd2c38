, cols AS (
    SELECT 'amount' AS column_name, amount AS x FROM typed_ledger
    UNION ALL SELECT 'value', "value" FROM typed_ledger
    UNION ALL SELECT 'fraud_result', CAST(fraud_result AS DOUBLE) FROM typed_ledger),
q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM cols GROUP BY column_name)
SELECT q.column_name, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS n_beyond
FROM q JOIN cols USING (column_name) GROUP BY q.column_name, q1, median, q3
