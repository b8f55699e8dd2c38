-- uses: rfm, standin_clusters, high_risk_cluster, standin_labels
, tx AS (SELECT coalesce(l.is_high_risk, 0) AS y FROM typed_ledger t LEFT JOIN standin_labels l ON t.account_id = l.account_id),
grains AS (
    SELECT 'customer' AS grain, count(*) FILTER (WHERE is_high_risk = 0) AS n0, count(*) FILTER (WHERE is_high_risk = 1) AS n1, count(*) AS n FROM standin_labels
    UNION ALL SELECT 'transaction', count(*) FILTER (WHERE y = 0), count(*) FILTER (WHERE y = 1), count(*) FROM tx)
SELECT grain, 0 AS is_high_risk, CAST(n0 AS BIGINT) AS count, 100.0 * n0 / n AS pct FROM grains
UNION ALL SELECT grain, 1, CAST(n1 AS BIGINT), 100.0 * n1 / n FROM grains
