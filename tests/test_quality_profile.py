import math

import numpy as np
import pytest

from riskframe.jobs import profile as profile_jobs
from riskframe.jobs import quality as quality_jobs
from riskframe.operators import profile, quality

SQL_CHECKED = [
    (quality_jobs, "structure_check"),
    (quality_jobs, "type_check"),
    (quality_jobs, "missing_values"),
    (quality_jobs, "duplicate_rows"),
    (quality_jobs, "outliers_iqr"),
    (quality_jobs, "outliers_zscore"),
    (quality_jobs, "class_distribution"),
    (quality_jobs, "collinear_pairs"),
    (quality_jobs, "quality_summary"),
    (quality_jobs, "data_dictionary"),
    (profile_jobs, "column_overview"),
    (profile_jobs, "numeric_summary"),
    (profile_jobs, "skewness"),
    (profile_jobs, "histogram"),
    (profile_jobs, "top_categories"),
    (profile_jobs, "correlation_matrix"),
    (profile_jobs, "box_stats"),
    (profile_jobs, "density"),
]


def _values(spark, xs, name="amount"):
    return spark.createDataFrame([(x,) for x in xs], f"{name} double")


def test_small_known_answers(spark):
    df = _values(spark, [1.0, 2.0, 3.0, 10.0, None])
    iqr = quality.outliers_iqr(df, ["amount"]).first()
    assert (iqr.q1, iqr.q3, iqr.lower, iqr.upper, iqr.outlier_count) == (1.75, 4.75, -2.75, 9.25, 1)
    assert iqr.outlier_pct == 20.0
    sk = profile.skewness(df, ["amount"]).first()
    assert abs(sk.g1 - 1.018234) < 1e-6 and abs(sk.g1_corrected - 1.763633) < 1e-6
    dup = spark.createDataFrame([("x",), ("x",), ("x",), ("y",)], "transaction_id string")
    r = {x.subset: x for x in quality.duplicate_rows(dup).collect()}
    assert (r["all"].duplicate_members, r["all"].surplus_rows) == (3, 2)


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "amount double, value double")
    rows = {(r.col_a, r.col_b): r.r for r in quality.correlation_matrix(df, ["amount", "value"]).collect()}
    assert rows[("amount", "amount")] == 1.0 and rows[("amount", "value")] is None and rows[("value", "value")] is None


def test_histogram_constant_column(spark):
    rows = profile.histogram(_values(spark, [4.0, 4.0]), ["amount"]).collect()
    assert len(rows) == 30 and sum(r["count"] for r in rows) == 2
    assert rows[0].bin_lower == 3.5 and abs(rows[-1].bin_upper - 4.5) < 1e-12


def test_density_binned_close_to_exact(spark, sf001):
    exact = {(r.column_name, r.point): r.density for r in profile_jobs.density(spark, sf001).collect()}
    approx = {(r.column_name, r.point): r.density for r in profile_jobs.density_binned(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for col in {c for c, _ in exact}:
        peak = max(v for (c, _), v in exact.items() if c == col)
        worst = max(abs(exact[k] - approx[k]) for k in exact if k[0] == col)
        assert worst <= 0.01 * peak


def test_approx_quartiles_within_rank_error(spark, sf001):
    from riskframe.jobs.tables import ledger

    df = ledger(spark, sf001)
    for r in profile.numeric_summary(df, approx=True).collect():
        xs = np.sort(np.array([x[0] for x in df.select(r.column_name).dropna().collect()], dtype=float))
        n = len(xs)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo, hi = np.searchsorted(xs, q, "left"), np.searchsorted(xs, q, "right")
            assert lo < hi, "must be an actual value"
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_bounded_exact_quantiles_match_numpy(spark):
    from riskframe.functions.stats import exact_quantile_values

    rng = np.random.default_rng(7)
    # Made-up heavy-tailed values with a large block of ties and negative credits.
    xs = np.concatenate([rng.lognormal(5, 2, 4000).round(2), np.full(1500, 7.0), -rng.exponential(100, 800).round(1)])
    df = spark.createDataFrame([(float(x), float(x) if i % 3 else None) for i, x in enumerate(xs)], "a double, b double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    coarse = exact_quantile_values(df, ["a", "b"], probs, accuracy=20, cells=4)
    direct = exact_quantile_values(df, ["a", "b"], probs)
    kept = np.array([x for i, x in enumerate(xs) if i % 3])
    for got in (coarse, direct):
        assert np.allclose(got["a"], [np.quantile(xs, p) for p in probs], rtol=1e-12)
        assert np.allclose(got["b"], [np.quantile(kept, p) for p in probs], rtol=1e-12)
    empty = spark.createDataFrame([(None,)], "a double")
    assert exact_quantile_values(empty, ["a"], [0.5]) == {"a": [None]}
    extremes = spark.createDataFrame([(x,) for x in (-1.7e308, -5e-324, 0.0, 5e-324, 1.7e308, float("inf"))], "a double")
    assert exact_quantile_values(extremes, ["a"], [0.0, 0.2, 0.6, 0.8, 1.0], cells=4) == {"a": [-1.7e308, -5e-324, 5e-324, 1.7e308, float("inf")]}

