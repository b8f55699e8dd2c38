, n AS (SELECT count(*) AS rows FROM typed_ledger),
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
      ON COLUMNS(*) INTO NAME column_name VALUE non_null_count),
d AS (
    SELECT lower(replace(regexp_replace(column_name, '^\s+|\s+$', '', 'g'), '_', '')) AS k,
           arg_min(definition, regexp_replace(column_name, '^\s+|\s+$', '', 'g') COLLATE "binary") AS definition
    FROM variable_definitions GROUP BY k)
SELECT column_name, CAST(non_null_count AS BIGINT) AS non_null_count,
       100.0 * ((SELECT rows FROM n) - non_null_count) / (SELECT rows FROM n) AS null_pct, d.definition
FROM c LEFT JOIN d ON lower(replace(c.column_name, '_', '')) = d.k
