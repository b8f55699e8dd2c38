-- uses: rfm
SELECT account_id, CAST(CASE WHEN frequency >= 20 THEN 0 WHEN recency_days IS NULL OR recency_days >= 30 THEN 1 ELSE 2 END AS INTEGER) AS cluster,
       recency_days, frequency, monetary_total
FROM rfm
