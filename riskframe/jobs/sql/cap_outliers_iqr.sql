, q AS (SELECT quantile_cont(amount, 0.25) AS a1, quantile_cont(amount, 0.75) AS a3,
               quantile_cont("value", 0.25) AS v1, quantile_cont("value", 0.75) AS v3 FROM typed_ledger),
b AS (SELECT a1 - 1.5 * (a3 - a1) AS alo, a3 + 1.5 * (a3 - a1) AS ahi,
             v1 - 1.5 * (v3 - v1) AS vlo, v3 + 1.5 * (v3 - v1) AS vhi FROM q)
SELECT transaction_id, received_at,
       CASE WHEN amount < alo THEN alo WHEN amount > ahi THEN ahi ELSE amount END AS amount,
       CASE WHEN "value" < vlo THEN vlo WHEN "value" > vhi THEN vhi ELSE "value" END AS "value"
FROM typed_ledger, b
