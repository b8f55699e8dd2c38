import pytest
from pyspark.ml import PipelineModel
from riskframe.jobs import features as jobs
from riskframe.operators import features, transforms
from riskframe.plans.feature_prep import apply_feature_state, fit_feature_state
from riskframe.jobs.tables import ledger

SQL_CHECKED = [
    "temporal_features", "log_features", "log1p_features", "interaction_features", "drop_incomplete",
    "top_n_binning", "impute", "cap_outliers_iqr", "cap_outliers_zscore", "scale_standard", "scale_minmax",
    "woe_encode", "information_value", "woe_iv_report", "model_ready_features",
]


def _col(spark, xs, name="amount", dtype="double"):
    return spark.createDataFrame([(x,) for x in xs], f"{name} {dtype}")


def test_scalers_and_capping_known_answers(spark):
    df = _col(spark, [1.0, 2.0, 3.0, 10.0, None])
    z = [r.amount for r in features.Scaler(["amount"]).fit(df).transform(df).collect()]
    assert [round(v, 6) if v is not None else None for v in z] == [-0.848528, -0.565685, -0.282843, 1.697056, None]
    capped = [r.amount for r in features.OutlierCapper(["amount"]).fit(df).transform(df).collect()]
    assert capped == [1.0, 2.0, 3.0, 9.25, None]
    const = _col(spark, [4.0, 4.0, None])
    assert [r.amount for r in features.Scaler(["amount"], "minmax").fit(const).transform(const).collect()] == [0.0, 0.0, None]
    model = features.Scaler(["amount"]).fit(df)
    back = [r.amount for r in model.inverse(model.transform(df)).collect()]
    assert [round(v, 9) for v in back[:4]] == [1.0, 2.0, 3.0, 10.0]


def test_logs_drop_sign(spark):
    df = _col(spark, [-9.0])
    assert round(transforms.log_features(df).first().amount_log, 6) == 2.302585
    assert round(transforms.log1p_features(df).first().amount_log, 6) == 2.397895


def test_woe_known_answer(spark):
    # Levels A 3/1, B 1/4, C 0/1 (events / non-events).
    rows = [("A", 1)] * 3 + [("A", 0)] + [("B", 1)] + [("B", 0)] * 4 + [("C", 0)] + [(None, 1)]
    df = spark.createDataFrame(rows, "product_category string, fraud_result int")
    t = {r.level: r for r in features.woe_table(df, ["product_category"], "fraud_result").collect()}
    assert round(t["A"].woe, 6) == 1.504077 and round(t["B"].woe, 6) == -0.980829 and round(t["C"].woe, 6) == -21.234091
    assert round(t["A"].iv, 6) == 4.825073
    model = features.WoEEncoder(["product_category"]).fit(df)
    probe = spark.createDataFrame([("A",), ("Z",), (None,)], "product_category string")
    assert [round(r.product_category_woe, 6) for r in model.transform(probe).collect()] == [1.504077, 0.0, 0.0]


def test_top_n_ties_and_other(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), ("c",), (None,)], "c string")
    out = [r.c for r in features.TopNBinner({"c": 1}).fit(df).transform(df).collect()]
    assert out == ["Other", "Other", "a", "a", "Other", "Other"]


def test_one_hot_levels(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("c",)], "c string")
    out = features.OneHot(["c"]).fit(df).transform(df)
    assert out.columns == ["c_b", "c_c", "c_nan"]
    assert [tuple(r) for r in out.collect()] == [(True, False, False), (False, False, False), (False, False, True), (False, True, False)]


def test_median_fill(spark):
    df = _col(spark, [1.0, 2.0, 3.0, 10.0, None])
    out = features.MissingValueImputer(numericCols=["amount"], strategy="median").fit(df).transform(df).collect()
    assert out[-1].amount == 2.5


def test_feature_state_roundtrip_is_exact(spark, sf001, tmp_path):
    df = ledger(spark, sf001)
    state = fit_feature_state(df)
    before = sorted(tuple(r) for r in apply_feature_state(state, df).collect())
    state.write().save(str(tmp_path / "state"))
    after = sorted(tuple(r) for r in apply_feature_state(PipelineModel.load(str(tmp_path / "state")), df).collect())
    assert before == after


def test_prune_collinear(spark, sf001):
    rows = jobs.prune_collinear(spark, sf001).collect()
    assert [r.position for r in rows] == list(range(14))
    assert rows[0].dropped is False
    for r in rows:
        assert r.dropped == (r.dropped_because is not None)
