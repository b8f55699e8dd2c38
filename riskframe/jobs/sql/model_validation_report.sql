-- uses: roc_auc
, s AS (SELECT * FROM holdout_scores WHERE score IS NOT NULL),
b AS (
    SELECT run_id, (SELECT count(*) FROM range(1, 10) r(k) WHERE score >= k / 10.0)::INT AS band, model_name, label, score FROM s),
bands AS (
    SELECT run_id, band, any_value(model_name) AS model_name, count(*) AS n, avg(score) AS mean_score,
           avg(CASE WHEN label = 1 THEN 1.0 ELSE 0 END) AS observed_rate FROM b GROUP BY run_id, band),
cdf AS (
    SELECT run_id, count(*) FILTER (WHERE label = 0) OVER upto / nullif(count(*) FILTER (WHERE label = 0) OVER (PARTITION BY run_id), 0)
           - count(*) FILTER (WHERE label = 1) OVER upto / nullif(count(*) FILTER (WHERE label = 1) OVER (PARTITION BY run_id), 0) AS lead
    FROM s WINDOW upto AS (PARTITION BY run_id ORDER BY score RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
ks AS (SELECT run_id, max(lead) AS ks FROM cdf GROUP BY run_id)
SELECT run_id, band, bands.model_name, n, mean_score, observed_rate, 2 * roc_auc - 1 AS gini, ks,
       sum(n * abs(mean_score - observed_rate)) OVER (PARTITION BY run_id) / sum(n) OVER (PARTITION BY run_id) AS calibration_error
FROM bands JOIN roc_auc USING (run_id) JOIN ks USING (run_id)
