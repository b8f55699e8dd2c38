"""Reports on customers and models: against reference SQL, and by hand on small rows made up for the tests."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from riskframe.errors import ValidationError
from riskframe.operators.scorecard import scorecard
from riskframe.plans.feature_prep import transaction_preparation


def test_preparation_without_optional_stages(spark, tmp_path):
    rows = spark.createDataFrame([(float(k), "a" if k % 3 else None, k % 2) for k in range(9)] + [(None, "b", 1)], "amount double, kind string, fraud int")
    pipeline, made = transaction_preparation({"kind": 1}, ["amount"], log=(), target="fraud", binning=False, woe=False, scaler="minmax")
    pipeline.fit(rows).write().save(str(tmp_path / "state"))
    out = PipelineModel.load(str(tmp_path / "state")).transform(rows)
    assert made == ["amount"] and out.columns == rows.columns
    assert [r["amount"] for r in out.collect()] == [*(k / 8 for k in range(9)), 0.5]


def test_scorecard_of_two_features(spark):
    draw = np.random.default_rng(3)
    x, y = draw.integers(0, 50, 400).astype(float), np.zeros(400)
    bad = (draw.random(400) < 0.1 + x / 100).astype(int)
    accounts = spark.createDataFrame(list(zip(x.tolist(), y.tolist(), bad.tolist())), "x double, y double, bad int")
    card = {(r["feature"], r["bin"]): r for r in scorecard(accounts, ["x", "y"]).collect()}
    cuts = [np.sort(x)[80 * k - 1] for k in range(1, 5)]
    assert [card["x", k]["upper"] for k in range(1, 6)] == [*cuts, None]
    bins = np.searchsorted(cuts, x) + 1
    for k in range(1, 6):
        inside = bins == k
        woe = np.log(bad[inside].sum() / bad.sum() / ((1 - bad[inside]).sum() / (1 - bad).sum()))
        assert (card["x", k]["accounts"], card["x", k]["bads"]) == (inside.sum(), bad[inside].sum())
        assert np.isclose(card["x", k]["woe"], woe)
    assert (card["y", 1]["accounts"], card["y", 1]["upper"]) == (400, 0.0) and abs(card["y", 1]["log_odds"]) < 1e-9
    weight, constant = card["x", 5]["log_odds"] / card["x", 5]["woe"], card["intercept", 0]["log_odds"]
    woes = np.array([card["x", k]["woe"] for k in bins])
    gap = 1 / (1 + np.exp(-weight * woes - constant)) - bad
    assert abs(gap.sum()) < 1e-6 and abs(gap @ woes + weight) < 1e-6  # no slope left
    with pytest.raises(ValidationError):
        scorecard(accounts.where("bad = 0"), ["x"])
