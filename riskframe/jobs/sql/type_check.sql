SELECT * FROM (VALUES
    ('transaction_id', 'string', 'string', true), ('account_id', 'string', 'string', true),
    ('product_category', 'string', 'string', true), ('channel_id', 'string', 'string', true),
    ('pricing_strategy', 'string', 'string', true), ('country_code', 'string', 'string', true),
    ('provider_id', 'string', 'string', true), ('transaction_start_time', 'string', 'string', true),
    ('amount', 'double', 'double', true), ('value', 'double', 'double', true),
    ('fraud_result', 'integer', 'int', true)) AS t(column_name, expected_type, actual_type, matches)
