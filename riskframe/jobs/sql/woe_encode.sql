, stacked AS (
    SELECT 'product_category' AS feature, product_category AS level, fraud_result AS y FROM typed_ledger
    UNION ALL SELECT 'channel_id', channel_id, fraud_result FROM typed_ledger
    UNION ALL SELECT 'provider_id', provider_id, fraud_result FROM typed_ledger
    UNION ALL SELECT 'pricing_strategy', pricing_strategy, fraud_result FROM typed_ledger),
counts AS (
    SELECT feature, level, count(*) FILTER (WHERE y = 1) AS events, count(*) FILTER (WHERE y = 0) AS non_events
    FROM stacked WHERE level IS NOT NULL AND y IS NOT NULL GROUP BY ALL),
tot AS (SELECT *, sum(events) OVER (PARTITION BY feature) AS ev, sum(non_events) OVER (PARTITION BY feature) AS nev FROM counts),
w AS (
    SELECT feature, level, ln(least(greatest(events / ev, 1e-10), 1 - 1e-10) / least(greatest(non_events / nev, 1e-10), 1 - 1e-10)) AS woe
    FROM tot WHERE ev > 0 AND nev > 0)
SELECT t.transaction_id, t.received_at,
       coalesce(a.woe, 0.0) AS product_category_woe, coalesce(b.woe, 0.0) AS channel_id_woe,
       coalesce(c.woe, 0.0) AS provider_id_woe, coalesce(d.woe, 0.0) AS pricing_strategy_woe
FROM typed_ledger t
LEFT JOIN w a ON a.feature = 'product_category' AND a.level = t.product_category
LEFT JOIN w b ON b.feature = 'channel_id' AND b.level = t.channel_id
LEFT JOIN w c ON c.feature = 'provider_id' AND c.level = t.provider_id
LEFT JOIN w d ON d.feature = 'pricing_strategy' AND d.level = t.pricing_strategy
