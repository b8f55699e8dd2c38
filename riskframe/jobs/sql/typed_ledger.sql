-- The typed ledger in DuckDB: times parsed as UTC, NaN amounts and values as NULL.
SELECT
    transaction_id, batch_id, account_id, subscription_id, customer_id, currency_code,
    country_code, provider_id, product_id, product_category, channel_id,
    CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
    CASE WHEN isnan("value") THEN NULL ELSE "value" END AS "value",
    CASE WHEN regexp_full_match(transaction_start_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}Z?')
         THEN try_strptime(substr(transaction_start_time, 1, 10) || ' ' || substr(transaction_start_time, 12, 8),
                           '%Y-%m-%d %H:%M:%S')
    END AS transaction_start_time,
    pricing_strategy, fraud_result, received_at
FROM ledger
