-- uses: rfm
, ranked AS (
    SELECT transaction_id, account_id, amount, "value",
           row_number() OVER (PARTITION BY transaction_id ORDER BY received_at NULLS FIRST, account_id NULLS FIRST,
                              amount NULLS FIRST, "value" NULLS FIRST) AS k
    FROM typed_ledger WHERE account_id IS NOT NULL),
tx AS (SELECT transaction_id, account_id, amount, "value" FROM ranked WHERE k = 1),
f AS (
    SELECT transaction_id, account_id, coalesce(amount, 0.0) AS amount, coalesce("value", 0.0) AS "value",
           coalesce(CAST(recency_days AS DOUBLE), 0.0) AS recency_days, coalesce(CAST(frequency AS DOUBLE), 0.0) AS frequency,
           coalesce(monetary_total, 0.0) AS monetary_total
    FROM tx LEFT JOIN rfm USING (account_id)),
z AS (
    SELECT transaction_id, account_id, 1 / (1 + exp(-(-1.0 + 0.1 * (amount - 1000.0) / 5000.0 + 0.1 * ("value" - 1000.0) / 5000.0
                                        + 0.8 * (recency_days - 30.0) / 30.0 - 0.6 * (frequency - 20.0) / 20.0
                                        - 0.3 * (monetary_total - 20000.0) / 100000.0))) AS p
    FROM f)
SELECT transaction_id, account_id, p AS risk_probability, CASE WHEN p >= 0.5 THEN 'high' ELSE 'low' END AS risk_class,
       p >= 0.5 AS is_high_risk
FROM z
