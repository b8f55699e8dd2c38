, stacked AS (
    SELECT 'product_category' AS c, product_category AS v FROM typed_ledger
    UNION ALL SELECT 'channel_id', channel_id FROM typed_ledger
    UNION ALL SELECT 'provider_id', provider_id FROM typed_ledger
    UNION ALL SELECT 'pricing_strategy', pricing_strategy FROM typed_ledger),
counts AS (SELECT c, v, count(*) AS n FROM stacked WHERE v IS NOT NULL GROUP BY ALL),
ranked AS (SELECT c, v, row_number() OVER (PARTITION BY c ORDER BY n DESC, v COLLATE "binary") AS r FROM counts),
kept AS (
    SELECT c, v FROM ranked
    WHERE r <= CASE c WHEN 'product_category' THEN 5 WHEN 'channel_id' THEN 3 WHEN 'provider_id' THEN 10 ELSE 4 END)
SELECT transaction_id, received_at,
       CASE WHEN product_category IN (SELECT v FROM kept WHERE c = 'product_category') THEN product_category ELSE 'Other' END AS product_category,
       CASE WHEN channel_id IN (SELECT v FROM kept WHERE c = 'channel_id') THEN channel_id ELSE 'Other' END AS channel_id,
       CASE WHEN provider_id IN (SELECT v FROM kept WHERE c = 'provider_id') THEN provider_id ELSE 'Other' END AS provider_id,
       CASE WHEN pricing_strategy IN (SELECT v FROM kept WHERE c = 'pricing_strategy') THEN pricing_strategy ELSE 'Other' END AS pricing_strategy
FROM typed_ledger
