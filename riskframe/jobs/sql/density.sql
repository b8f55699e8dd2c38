, cols AS (
    SELECT 'amount' AS column_name, amount AS x FROM typed_ledger
    UNION ALL SELECT 'value', "value" FROM typed_ledger
    UNION ALL SELECT 'fraud_result', CAST(fraud_result AS DOUBLE) FROM typed_ledger),
s AS (
    SELECT column_name, count(x) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi
    FROM cols GROUP BY column_name HAVING count(x) >= 2 AND stddev_samp(x) > 0),
p AS (SELECT column_name, n, sd * power(n, -0.2) AS h, lo - (hi - lo) / 2 AS g0, (hi - lo) * 2 / 999 AS dx FROM s),
grid AS (SELECT column_name, range AS point, g0 + range * dx AS x, n, h FROM p, range(1000)),
vals AS (SELECT column_name, x AS v, count(*) AS w FROM cols WHERE x IS NOT NULL GROUP BY ALL)
SELECT g.column_name, CAST(g.point AS INTEGER) AS point, g.x,
       sum(w * exp(-0.5 * power((g.x - v) / g.h, 2))) / sqrt(2 * pi()) / (g.n * g.h) AS density
FROM grid g JOIN vals USING (column_name)
GROUP BY g.column_name, g.point, g.x, g.n, g.h
