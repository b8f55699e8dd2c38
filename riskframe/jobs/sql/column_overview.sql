, meta(column_name, position, data_type, role) AS (VALUES
    ('transaction_id', 0, 'string', 'categorical'), ('batch_id', 1, 'string', 'categorical'),
    ('account_id', 2, 'string', 'categorical'), ('subscription_id', 3, 'string', 'categorical'),
    ('customer_id', 4, 'string', 'categorical'), ('currency_code', 5, 'string', 'categorical'),
    ('country_code', 6, 'string', 'categorical'), ('provider_id', 7, 'string', 'categorical'),
    ('product_id', 8, 'string', 'categorical'), ('product_category', 9, 'string', 'categorical'),
    ('channel_id', 10, 'string', 'categorical'), ('amount', 11, 'double', 'numeric'),
    ('value', 12, 'double', 'numeric'), ('transaction_start_time', 13, 'timestamp', 'other'),
    ('pricing_strategy', 14, 'string', 'categorical'), ('fraud_result', 15, 'int', 'numeric'),
    ('received_at', 16, 'timestamp', 'other')),
c AS (UNPIVOT (SELECT count(transaction_id) AS transaction_id, count(batch_id) AS batch_id,
                      count(account_id) AS account_id, count(subscription_id) AS subscription_id,
                      count(customer_id) AS customer_id, count(currency_code) AS currency_code,
                      count(country_code) AS country_code, count(provider_id) AS provider_id,
                      count(product_id) AS product_id, count(product_category) AS product_category,
                      count(channel_id) AS channel_id, count(amount) AS amount, count("value") AS "value",
                      count(transaction_start_time) AS transaction_start_time,
                      count(pricing_strategy) AS pricing_strategy, count(fraud_result) AS fraud_result,
                      count(received_at) AS received_at
               FROM typed_ledger)
      ON COLUMNS(*) INTO NAME column_name VALUE non_null_count)
SELECT column_name, CAST(position AS INTEGER) AS position, data_type, role, CAST(non_null_count AS BIGINT) AS non_null_count
FROM meta JOIN c USING (column_name)
