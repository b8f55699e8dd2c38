SELECT CAST(count(*) AS BIGINT) AS row_count, CAST([] AS VARCHAR[]) AS missing_columns, count(*) > 0 AS ok FROM ledger
