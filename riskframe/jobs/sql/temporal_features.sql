SELECT transaction_id, received_at,
       CAST(hour(transaction_start_time) AS INTEGER) AS transaction_hour,
       CAST(day(transaction_start_time) AS INTEGER) AS transaction_day,
       CAST(isodow(transaction_start_time) - 1 AS INTEGER) AS transaction_dow,
       CAST(month(transaction_start_time) AS INTEGER) AS transaction_month,
       CAST(quarter(transaction_start_time) AS INTEGER) AS transaction_quarter,
       CAST(year(transaction_start_time) AS INTEGER) AS transaction_year,
       CAST(coalesce(isodow(transaction_start_time) >= 6, false) AS INTEGER) AS is_weekend,
       CAST(coalesce(hour(transaction_start_time) >= 22 OR hour(transaction_start_time) < 5, false) AS INTEGER) AS is_night_transaction
FROM typed_ledger
