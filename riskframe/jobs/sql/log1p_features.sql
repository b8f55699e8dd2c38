SELECT transaction_id, received_at, amount, ln(1 + abs(amount) + 1.0) AS amount_log FROM typed_ledger
