, stacked AS (
    SELECT 'product_category' AS column_name, product_category AS level FROM typed_ledger
    UNION ALL SELECT 'channel_id', channel_id FROM typed_ledger
    UNION ALL SELECT 'pricing_strategy', pricing_strategy FROM typed_ledger
    UNION ALL SELECT 'country_code', country_code FROM typed_ledger
    UNION ALL SELECT 'provider_id', provider_id FROM typed_ledger),
c AS (SELECT column_name, level, count(*) AS n FROM stacked WHERE level IS NOT NULL GROUP BY ALL),
r AS (SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level COLLATE "binary" ASC) AS INTEGER) AS rank,
             level, CAST(n AS BIGINT) AS count FROM c)
SELECT * FROM r WHERE rank <= 20
