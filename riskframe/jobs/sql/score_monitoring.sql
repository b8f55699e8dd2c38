-- uses: request_validation
, r AS (
    SELECT *, 1 / (1 + exp(-(-1.5 - 0.2 * (amount - 2500.0) / 5000.0 - 0.2 * ("value" - 2400.0) / 5000.0
                             + 1.2 * (recency_days - 60.0) / 35.0 - 0.8 * (frequency - 18.0) / 30.0
                             - 0.6 * (monetary_total - 45000.0) / 200000.0))) AS p
    FROM request_validation
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1)
SELECT CAST(received_at AS DATE) AS day, count(*) AS requests, count(*) FILTER (WHERE accepted) AS scored,
       count(*) FILTER (WHERE p >= 0.5) AS high_risk,
       CASE WHEN scored > 0 THEN high_risk / scored END AS high_risk_share,
       count(*) FILTER (WHERE reason = 'malformed_json') AS malformed_json, count(*) FILTER (WHERE reason = 'missing_features') AS missing_features,
       count(*) FILTER (WHERE reason = 'missing_field') AS missing_field, count(*) FILTER (WHERE reason = 'not_numeric') AS not_numeric,
       count(*) FILTER (WHERE reason = 'negative') AS negative
FROM r GROUP BY day
