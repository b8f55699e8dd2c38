, n AS (SELECT count(*) AS rows FROM typed_ledger),
counts AS (
    UNPIVOT (SELECT count(*) FILTER (WHERE transaction_id IS NULL) AS transaction_id,
                    count(*) FILTER (WHERE batch_id IS NULL) AS batch_id,
                    count(*) FILTER (WHERE account_id IS NULL) AS account_id,
                    count(*) FILTER (WHERE subscription_id IS NULL) AS subscription_id,
                    count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
                    count(*) FILTER (WHERE currency_code IS NULL) AS currency_code,
                    count(*) FILTER (WHERE country_code IS NULL) AS country_code,
                    count(*) FILTER (WHERE provider_id IS NULL) AS provider_id,
                    count(*) FILTER (WHERE product_id IS NULL) AS product_id,
                    count(*) FILTER (WHERE product_category IS NULL) AS product_category,
                    count(*) FILTER (WHERE channel_id IS NULL) AS channel_id,
                    count(*) FILTER (WHERE amount IS NULL) AS amount,
                    count(*) FILTER (WHERE "value" IS NULL) AS "value",
                    count(*) FILTER (WHERE transaction_start_time IS NULL) AS transaction_start_time,
                    count(*) FILTER (WHERE pricing_strategy IS NULL) AS pricing_strategy,
                    count(*) FILTER (WHERE fraud_result IS NULL) AS fraud_result,
                    count(*) FILTER (WHERE received_at IS NULL) AS received_at
             FROM typed_ledger)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count,
       100.0 * null_count / (SELECT rows FROM n) AS null_pct,
       100.0 * null_count / (SELECT rows FROM n) > 50 AS above_threshold
FROM counts WHERE null_count > 0
