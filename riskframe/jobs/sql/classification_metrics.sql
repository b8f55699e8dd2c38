, a AS (
    SELECT run_id, any_value(model_name) AS model_name, count(*) AS n,
           count(*) FILTER (WHERE (score >= 0.5) = (label = 1)) AS correct,
           count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp,
           count(*) FILTER (WHERE score >= 0.5) AS pp, count(*) FILTER (WHERE label = 1) AS ap
    FROM holdout_scores WHERE score IS NOT NULL GROUP BY run_id),
b AS (SELECT *, CASE WHEN pp > 0 THEN tp / pp ELSE 0 END AS p, CASE WHEN ap > 0 THEN tp / ap ELSE 0 END AS r FROM a)
SELECT run_id, model_name, CAST(n AS BIGINT) AS n, CASE WHEN n > 0 THEN correct / n ELSE 0 END AS accuracy,
       p AS "precision", r AS recall, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1
FROM b
