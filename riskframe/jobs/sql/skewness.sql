, cols AS (
    SELECT 'amount' AS column_name, amount AS x FROM typed_ledger
    UNION ALL SELECT 'value', "value" FROM typed_ledger
    UNION ALL SELECT 'fraud_result', CAST(fraud_result AS DOUBLE) FROM typed_ledger),
m AS (SELECT column_name, count(x) AS n, avg(x) AS mu FROM cols GROUP BY column_name),
mom AS (
    SELECT column_name, any_value(n) AS n, avg(power(x - mu, 2)) AS m2, avg(power(x - mu, 3)) AS m3
    FROM cols JOIN m USING (column_name) WHERE x IS NOT NULL GROUP BY column_name),
g AS (SELECT m.column_name, m.n, CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS g1 FROM m LEFT JOIN mom USING (column_name))
SELECT column_name, CAST(n AS BIGINT) AS n, g1,
       CASE WHEN n >= 3 THEN g1 * sqrt(n * (n - 1.0)) / (n - 2.0) END AS g1_corrected
FROM g
