-- uses: customer_behaviour
, wide AS (
    SELECT account_id,
           CAST(total_transactions AS DOUBLE) AS total_transactions, total_amount, mean_amount, std_amount,
           max_amount, min_amount, CAST(fraud_count AS DOUBLE) AS fraud_count, fraud_rate,
           CAST(most_common_hour AS DOUBLE) AS most_common_hour, CAST(most_common_day AS DOUBLE) AS most_common_day,
           CAST(days_since_first_tx AS DOUBLE) AS days_since_first_tx, CAST(recency_days AS DOUBLE) AS recency_days,
           night_transaction_ratio, weekend_transaction_ratio
    FROM customer_behaviour),
long AS (
    SELECT * FROM wide UNPIVOT INCLUDE NULLS (x FOR feature IN (
        total_transactions, total_amount, mean_amount, std_amount, max_amount, min_amount, fraud_count, fraud_rate,
        most_common_hour, most_common_day, days_since_first_tx, recency_days, night_transaction_ratio,
        weekend_transaction_ratio))),
m AS (SELECT feature, avg(x) AS mu FROM long GROUP BY feature),
filled AS (SELECT account_id, feature, coalesce(x, mu) AS x FROM long JOIN m USING (feature)),
q AS (SELECT feature, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM filled GROUP BY feature),
clipped AS (
    SELECT account_id, feature,
           CASE WHEN x < q1 - 1.5 * (q3 - q1) THEN q1 - 1.5 * (q3 - q1)
                WHEN x > q3 + 1.5 * (q3 - q1) THEN q3 + 1.5 * (q3 - q1) ELSE x END AS x
    FROM filled JOIN q USING (feature)),
s AS (SELECT feature, avg(x) AS mu, stddev_pop(x) AS sd FROM clipped GROUP BY feature),
scaled AS (
    SELECT account_id, feature, CASE WHEN sd = 0 THEN 0.0 ELSE (x - mu) / sd END AS z
    FROM clipped JOIN s USING (feature))
SELECT account_id,
       first(z) FILTER (WHERE feature = 'total_transactions') AS total_transactions,
       first(z) FILTER (WHERE feature = 'total_amount') AS total_amount,
       first(z) FILTER (WHERE feature = 'mean_amount') AS mean_amount,
       first(z) FILTER (WHERE feature = 'std_amount') AS std_amount,
       first(z) FILTER (WHERE feature = 'max_amount') AS max_amount,
       first(z) FILTER (WHERE feature = 'min_amount') AS min_amount,
       first(z) FILTER (WHERE feature = 'fraud_count') AS fraud_count,
       first(z) FILTER (WHERE feature = 'fraud_rate') AS fraud_rate,
       first(z) FILTER (WHERE feature = 'most_common_hour') AS most_common_hour,
       first(z) FILTER (WHERE feature = 'most_common_day') AS most_common_day,
       first(z) FILTER (WHERE feature = 'days_since_first_tx') AS days_since_first_tx,
       first(z) FILTER (WHERE feature = 'recency_days') AS recency_days,
       first(z) FILTER (WHERE feature = 'night_transaction_ratio') AS night_transaction_ratio,
       first(z) FILTER (WHERE feature = 'weekend_transaction_ratio') AS weekend_transaction_ratio
FROM scaled GROUP BY account_id
