-- uses: rfm, standin_clusters, high_risk_cluster
SELECT CAST(s.cluster AS INTEGER) AS cluster, CAST(count(*) AS BIGINT) AS customers,
       round_even(100.0 * count(*) / (SELECT count(*) FROM standin_clusters), 2) AS share_pct,
       round_even(avg(recency_days), 2) AS recency_mean, round_even(stddev_samp(recency_days), 2) AS recency_std,
       round_even(min(recency_days), 2)::DOUBLE AS recency_min, round_even(max(recency_days), 2)::DOUBLE AS recency_max,
       round_even(avg(frequency), 2) AS frequency_mean, round_even(stddev_samp(frequency), 2) AS frequency_std,
       round_even(min(frequency), 2)::DOUBLE AS frequency_min, round_even(max(frequency), 2)::DOUBLE AS frequency_max,
       round_even(avg(monetary_total), 2) AS monetary_mean, round_even(stddev_samp(monetary_total), 2) AS monetary_std,
       round_even(min(monetary_total), 2) AS monetary_min, round_even(max(monetary_total), 2) AS monetary_max,
       any_value(h.is_high_risk) AS is_high_risk
FROM standin_clusters s JOIN high_risk_cluster h USING (cluster)
GROUP BY s.cluster
