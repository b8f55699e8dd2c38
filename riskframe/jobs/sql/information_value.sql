, stacked AS (
    SELECT 'product_category' AS feature, product_category AS level, fraud_result AS y FROM typed_ledger
    UNION ALL SELECT 'channel_id', channel_id, fraud_result FROM typed_ledger
    UNION ALL SELECT 'provider_id', provider_id, fraud_result FROM typed_ledger
    UNION ALL SELECT 'pricing_strategy', pricing_strategy, fraud_result FROM typed_ledger),
counts AS (
    SELECT feature, level, count(*) FILTER (WHERE y = 1) AS events, count(*) FILTER (WHERE y = 0) AS non_events
    FROM stacked WHERE level IS NOT NULL AND y IS NOT NULL GROUP BY ALL),
tot AS (SELECT *, sum(events) OVER (PARTITION BY feature) AS ev, sum(non_events) OVER (PARTITION BY feature) AS nev FROM counts),
shares AS (
    SELECT feature, least(greatest(events / ev, 1e-10), 1 - 1e-10) AS p1,
           least(greatest(non_events / nev, 1e-10), 1 - 1e-10) AS p0
    FROM tot WHERE ev > 0 AND nev > 0),
iv AS (SELECT feature, sum((p1 - p0) * ln(p1 / p0)) AS iv FROM shares GROUP BY feature)
SELECT feature, iv, CAST(row_number() OVER (ORDER BY iv DESC, feature) AS INTEGER) AS rank FROM iv
