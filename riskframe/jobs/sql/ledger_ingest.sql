SELECT * FROM typed_ledger
