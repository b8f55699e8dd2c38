-- uses: top_n_binning
, numbered AS (SELECT row_number() OVER (ORDER BY transaction_id, received_at) AS i, * FROM typed_ledger),
binned AS (SELECT row_number() OVER (ORDER BY transaction_id, received_at) AS i, * FROM top_n_binning),
filled AS (
    SELECT n.i, n.transaction_id, n.received_at, fraud_result, coalesce(amount, avg(amount) OVER ()) AS a, coalesce("value", avg("value") OVER ()) AS v,
           b.product_category, b.channel_id, b.provider_id, b.pricing_strategy FROM numbered n JOIN binned b ON n.i = b.i),
q AS (SELECT quantile_cont(a, 0.25) AS a1, quantile_cont(a, 0.75) AS a3, quantile_cont(v, 0.25) AS v1, quantile_cont(v, 0.75) AS v3 FROM filled),
capped AS (
    SELECT filled.* EXCLUDE (a, v), least(greatest(a, a1 - 1.5 * (a3 - a1)), a3 + 1.5 * (a3 - a1)) AS a,
           least(greatest(v, v1 - 1.5 * (v3 - v1)), v3 + 1.5 * (v3 - v1)) AS v FROM filled, q),
stacked AS (
    SELECT i, f, CASE f WHEN 0 THEN product_category WHEN 1 THEN channel_id WHEN 2 THEN provider_id ELSE pricing_strategy END AS level, fraud_result AS y
    FROM capped, range(4) r(f)),
counts AS (SELECT f, level, count(*) FILTER (WHERE y = 1) AS ev, count(*) FILTER (WHERE y = 0) AS nev FROM stacked GROUP BY f, level),
w AS (
    SELECT f, level, ln(least(greatest(ev / sum(ev) OVER (PARTITION BY f), 1e-10), 1 - 1e-10)
                      / least(greatest(nev / sum(nev) OVER (PARTITION BY f), 1e-10), 1 - 1e-10)) AS woe
    FROM counts WHERE ev + nev > 0),
e AS (
    SELECT transaction_id, received_at, fraud_result, a AS x0, v AS x1, ln(abs(a) + 2) AS x2,
           coalesce(w0.woe, 0) AS x3, coalesce(w1.woe, 0) AS x4, coalesce(w2.woe, 0) AS x5, coalesce(w3.woe, 0) AS x6
    FROM capped
    LEFT JOIN w w0 ON w0.f = 0 AND w0.level = product_category LEFT JOIN w w1 ON w1.f = 1 AND w1.level = channel_id
    LEFT JOIN w w2 ON w2.f = 2 AND w2.level = provider_id LEFT JOIN w w3 ON w3.f = 3 AND w3.level = pricing_strategy)
SELECT transaction_id, received_at, fraud_result,
       coalesce((x0 - avg(x0) OVER ()) / nullif(stddev_pop(x0) OVER (), 0), 0) AS amount,
       coalesce((x1 - avg(x1) OVER ()) / nullif(stddev_pop(x1) OVER (), 0), 0) AS "value",
       coalesce((x2 - avg(x2) OVER ()) / nullif(stddev_pop(x2) OVER (), 0), 0) AS amount_log,
       coalesce((x3 - avg(x3) OVER ()) / nullif(stddev_pop(x3) OVER (), 0), 0) AS product_category_woe,
       coalesce((x4 - avg(x4) OVER ()) / nullif(stddev_pop(x4) OVER (), 0), 0) AS channel_id_woe,
       coalesce((x5 - avg(x5) OVER ()) / nullif(stddev_pop(x5) OVER (), 0), 0) AS provider_id_woe,
       coalesce((x6 - avg(x6) OVER ()) / nullif(stddev_pop(x6) OVER (), 0), 0) AS pricing_strategy_woe
FROM e
