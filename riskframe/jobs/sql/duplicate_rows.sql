, g_all AS (SELECT count(*) AS n FROM typed_ledger GROUP BY transaction_id, batch_id, account_id, subscription_id, customer_id, currency_code, country_code, provider_id, product_id, product_category, channel_id, amount, "value", transaction_start_time, pricing_strategy, fraud_result, received_at),
g_id AS (SELECT count(*) AS n FROM typed_ledger GROUP BY transaction_id)
SELECT 'all' AS subset, CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS duplicate_members,
       CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS surplus_rows FROM g_all
UNION ALL
SELECT 'transaction_id', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT),
       CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) FROM g_id
