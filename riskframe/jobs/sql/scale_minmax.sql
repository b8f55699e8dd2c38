, s AS (SELECT min(amount) AS alo, max(amount) AS ahi, min("value") AS vlo, max("value") AS vhi FROM typed_ledger)
SELECT transaction_id, received_at,
       CASE WHEN ahi = alo THEN (CASE WHEN amount IS NOT NULL THEN 0.0 END) ELSE (amount - alo) / (ahi - alo) END AS amount,
       CASE WHEN vhi = vlo THEN (CASE WHEN "value" IS NOT NULL THEN 0.0 END) ELSE ("value" - vlo) / (vhi - vlo) END AS "value"
FROM typed_ledger, s
