, s AS (SELECT avg(amount) AS am, stddev_samp(amount) AS asd, avg("value") AS vm, stddev_samp("value") AS vsd FROM typed_ledger)
SELECT transaction_id, received_at,
       CASE WHEN amount < am - 3 * asd THEN am - 3 * asd WHEN amount > am + 3 * asd THEN am + 3 * asd ELSE amount END AS amount,
       CASE WHEN "value" < vm - 3 * vsd THEN vm - 3 * vsd WHEN "value" > vm + 3 * vsd THEN vm + 3 * vsd ELSE "value" END AS "value"
FROM typed_ledger, s
