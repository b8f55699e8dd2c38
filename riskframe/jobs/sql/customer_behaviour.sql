, ref AS (SELECT max(transaction_start_time) AS t FROM typed_ledger),
hours AS (
    SELECT account_id, hour(transaction_start_time) AS h, count(*) AS n FROM typed_ledger
    WHERE account_id IS NOT NULL AND transaction_start_time IS NOT NULL GROUP BY ALL),
days AS (
    SELECT account_id, day(transaction_start_time) AS d, count(*) AS n FROM typed_ledger
    WHERE account_id IS NOT NULL AND transaction_start_time IS NOT NULL GROUP BY ALL),
modal_hour AS (SELECT account_id, arg_min(h, (-n, h)) AS h FROM hours GROUP BY account_id),
modal_day AS (SELECT account_id, arg_min(d, (-n, d)) AS d FROM days GROUP BY account_id),
agg AS (
    SELECT account_id,
           count(*) AS total_transactions,
           coalesce(sum(amount), 0.0) AS total_amount,
           avg(amount) AS mean_amount,
           coalesce(stddev_samp(amount), 0.0) AS std_amount,
           max(amount) AS max_amount,
           min(amount) AS min_amount,
           coalesce(sum(fraud_result), 0) AS fraud_count,
           avg(fraud_result) AS fraud_rate,
           min(transaction_start_time) AS first_t,
           max(transaction_start_time) AS last_t,
           count(*) FILTER (WHERE hour(transaction_start_time) >= 22 OR hour(transaction_start_time) < 5) AS night,
           count(*) FILTER (WHERE isodow(transaction_start_time) >= 6) AS weekend
    FROM typed_ledger WHERE account_id IS NOT NULL GROUP BY account_id)
SELECT a.account_id,
       CAST(total_transactions AS BIGINT) AS total_transactions,
       total_amount, mean_amount, std_amount, max_amount, min_amount,
       CAST(fraud_count AS BIGINT) AS fraud_count,
       fraud_rate,
       CAST(mh.h AS INTEGER) AS most_common_hour,
       CAST(md.d AS INTEGER) AS most_common_day,
       CAST(floor(date_diff('microsecond', first_t, last_t) / 86400000000.0) AS BIGINT) AS days_since_first_tx,
       CAST(floor(date_diff('microsecond', last_t, (SELECT t FROM ref)) / 86400000000.0) AS BIGINT) AS recency_days,
       night / total_transactions AS night_transaction_ratio,
       weekend / total_transactions AS weekend_transaction_ratio
FROM agg a LEFT JOIN modal_hour mh USING (account_id) LEFT JOIN modal_day md USING (account_id)
