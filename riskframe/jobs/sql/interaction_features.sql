SELECT transaction_id, received_at, amount * "value" AS amount_x_value,
       amount * fraud_result AS amount_x_fraud_result, "value" * fraud_result AS value_x_fraud_result
FROM typed_ledger
