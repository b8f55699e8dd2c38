, c AS (SELECT fraud_result AS class_value, count(*) AS n FROM typed_ledger GROUP BY fraud_result),
t AS (SELECT sum(n) AS total, count(class_value) AS classes, min(n) FILTER (WHERE class_value IS NOT NULL) AS smallest FROM c)
SELECT CAST(class_value AS INTEGER) AS class_value, CAST(n AS BIGINT) AS count, n / total AS share,
       CAST(total AS BIGINT) AS total, coalesce(classes >= 2 AND smallest / total < 0.001, false) AS warn
FROM c, t WHERE class_value IS NOT NULL
