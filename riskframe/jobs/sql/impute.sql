, m AS (SELECT avg(amount) AS a, avg("value") AS v, avg(fraud_result) AS f FROM typed_ledger),
stacked AS (
    SELECT 'product_category' AS c, product_category AS x FROM typed_ledger
    UNION ALL SELECT 'channel_id', channel_id FROM typed_ledger
    UNION ALL SELECT 'pricing_strategy', pricing_strategy FROM typed_ledger
    UNION ALL SELECT 'country_code', country_code FROM typed_ledger
    UNION ALL SELECT 'provider_id', provider_id FROM typed_ledger),
counts AS (SELECT c, x, count(*) AS n FROM stacked WHERE x IS NOT NULL GROUP BY ALL),
modes AS (SELECT c, arg_min(x, (-n, x COLLATE "binary")) AS x FROM counts GROUP BY c)
SELECT transaction_id, received_at,
       coalesce(amount, (SELECT a FROM m)) AS amount,
       coalesce("value", (SELECT v FROM m)) AS "value",
       coalesce(CAST(fraud_result AS DOUBLE), (SELECT f FROM m)) AS fraud_result,
       coalesce(product_category, (SELECT x FROM modes WHERE c = 'product_category')) AS product_category,
       coalesce(channel_id, (SELECT x FROM modes WHERE c = 'channel_id')) AS channel_id,
       coalesce(pricing_strategy, (SELECT x FROM modes WHERE c = 'pricing_strategy')) AS pricing_strategy,
       coalesce(country_code, (SELECT x FROM modes WHERE c = 'country_code')) AS country_code,
       coalesce(provider_id, (SELECT x FROM modes WHERE c = 'provider_id')) AS provider_id
FROM typed_ledger
