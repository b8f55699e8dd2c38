-- uses: request_validation
, a AS (SELECT DISTINCT request_id, amount, "value", recency_days, frequency, monetary_total FROM request_validation WHERE accepted),
z AS (
    SELECT request_id, 1 / (1 + exp(-(-1.0 + 0.1 * (amount - 1000.0) / 5000.0 + 0.1 * ("value" - 1000.0) / 5000.0
                                        + 0.8 * (recency_days - 30.0) / 30.0 - 0.6 * (frequency - 20.0) / 20.0
                                        - 0.3 * (monetary_total - 20000.0) / 100000.0))) AS p
    FROM a)
SELECT request_id, p AS risk_probability, CASE WHEN p >= 0.5 THEN 'high' ELSE 'low' END AS risk_class, p >= 0.5 AS is_high_risk FROM z
