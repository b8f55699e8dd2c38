, cols AS (
    SELECT 'amount' AS column_name, amount AS x FROM typed_ledger
    UNION ALL SELECT 'value', "value" FROM typed_ledger
    UNION ALL SELECT 'fraud_result', CAST(fraud_result AS DOUBLE) FROM typed_ledger),
rng AS (
    SELECT column_name,
           CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM cols GROUP BY column_name HAVING count(x) > 0),
w AS (SELECT column_name, lo, hi, (hi - lo) / 30 AS w FROM rng),
b AS (
    SELECT column_name, x, lo, w, floor((x - lo) / w) AS b0 FROM cols JOIN w USING (column_name) WHERE x IS NOT NULL),
binned AS (
    SELECT column_name,
           least(greatest(CASE WHEN x < lo + b0 * w THEN b0 - 1 WHEN x >= lo + (b0 + 1) * w THEN b0 + 1 ELSE b0 END, 0), 29) AS bin
    FROM b),
grid AS (SELECT column_name, lo, w, range AS bin FROM w, range(30))
SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin, lo + g.bin * w AS bin_lower, lo + (g.bin + 1) * w AS bin_upper,
       CAST(count(binned.bin) AS BIGINT) AS count
FROM grid g LEFT JOIN binned ON g.column_name = binned.column_name AND g.bin = binned.bin
GROUP BY g.column_name, g.bin, lo, w
