, p AS (
    SELECT request_id, received_at, body,
           CASE WHEN json_valid(body) THEN json_type(body) END AS doc_type,
           CASE WHEN json_valid(body) THEN json_type(body, '$.features') END AS f_type
    FROM score_requests),
f AS (
    SELECT *, list_transform(['amount', 'value', 'recency_days', 'frequency', 'monetary_total'],
                             lambda k: CASE WHEN f_type = 'OBJECT' THEN json_type(json_extract(body, '$.features'), '$."' || k || '"') END) AS types,
              list_transform(['amount', 'value', 'recency_days', 'frequency', 'monetary_total'],
                             lambda k: CASE WHEN f_type = 'OBJECT' THEN json_extract_string(json_extract(body, '$.features'), '$."' || k || '"') END) AS texts
    FROM p),
v AS (
    SELECT *, list_transform(list_zip(types, texts), lambda t: CASE
                 WHEN t[1] IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(t[2] AS DOUBLE)
                 WHEN t[1] = 'VARCHAR' AND regexp_full_match(t[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t[2] AS DOUBLE)
                 END) AS vals
    FROM f),
r AS (
    SELECT *, CASE
        WHEN doc_type IS DISTINCT FROM 'OBJECT' THEN 'malformed_json'
        WHEN f_type IS DISTINCT FROM 'OBJECT' THEN 'missing_features'
        WHEN list_bool_or(list_transform(types, lambda t: t IS NULL OR t = 'NULL')) THEN 'missing_field'
        WHEN list_bool_or(list_transform(vals, lambda x: x IS NULL)) THEN 'not_numeric'
        WHEN list_bool_or(list_transform(vals, lambda x: x < 0)) THEN 'negative'
        END AS reason
    FROM v)
SELECT request_id, received_at, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN vals[1] END AS amount, CASE WHEN reason IS NULL THEN vals[2] END AS "value",
       CASE WHEN reason IS NULL THEN vals[3] END AS recency_days, CASE WHEN reason IS NULL THEN vals[4] END AS frequency,
       CASE WHEN reason IS NULL THEN vals[5] END AS monetary_total
FROM r
