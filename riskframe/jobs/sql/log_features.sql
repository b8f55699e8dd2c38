SELECT transaction_id, received_at, amount, ln(abs(amount) + 1.0) AS amount_log FROM typed_ledger
