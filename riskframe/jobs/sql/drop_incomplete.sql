SELECT * FROM typed_ledger
WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND amount IS NOT NULL AND transaction_start_time IS NOT NULL
