, s AS (SELECT avg(amount) AS am, stddev_pop(amount) AS asd, avg("value") AS vm, stddev_pop("value") AS vsd FROM typed_ledger)
SELECT transaction_id, received_at,
       CASE WHEN asd = 0 THEN (CASE WHEN amount IS NOT NULL THEN 0.0 END) ELSE (amount - am) / asd END AS amount,
       CASE WHEN vsd = 0 THEN (CASE WHEN "value" IS NOT NULL THEN 0.0 END) ELSE ("value" - vm) / vsd END AS "value"
FROM typed_ledger, s
