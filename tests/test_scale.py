"""Plans and memory of steps that have to hold for tables of any size."""

import datetime as dt
import tracemalloc

import numpy as np

from riskframe.llm import spelling_variants
from riskframe.operators import customers, quality


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def stored(df, folder):
    """The rows as a small file, whose size Spark knows."""
    df.write.parquet(str(folder))
    return df.sparkSession.read.parquet(str(folder))


def test_signatures_are_not_collected_on_the_driver(spark, tmp_path):
    words = stored(spark.createDataFrame([("planet", 9), ("planets", 50)], "word string, n long"), tmp_path / "words")
    pairs = spelling_variants.near_pairs(words)
    assert "Broadcast" not in plan(pairs)
    assert [tuple(r) for r in pairs.collect()] == [("planet", 9, "planets", 50)]


def ledger(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [(f"t{k}", "a", day + dt.timedelta(days=k), 5.0, 0, day) for k in range(3)]
    return spark.createDataFrame(
        rows, "transaction_id string, account_id string, transaction_start_time timestamp, amount double, fraud_result int, received_at timestamp"
    )


def test_sums_of_hours_are_not_collected_on_the_driver(spark, tmp_path):
    features = customers.history_features(stored(ledger(spark), tmp_path / "ledger"))
    assert "Broadcast" not in plan(features)
    assert sorted(r["monetary_30d"] for r in features.collect()) == [0.0, 5.0, 10.0]


def test_copies_are_counted_after_the_rows_are_dealt_by_key(spark):
    rows = ledger(spark).unionByName(ledger(spark).limit(1))
    summary = quality.quality_summary(rows)
    assert "REPARTITION_BY_COL" in plan(summary)
    assert summary.first()["surplus_duplicates"] == 1


def test_repeated_rows_are_counted_after_they_are_dealt_by_key(spark):
    rows = ledger(spark).unionByName(ledger(spark).limit(1))
    found = quality.duplicate_rows(rows, {"all": rows.columns})
    assert "REPARTITION_BY_COL" in plan(found)
    assert found.first()["surplus_rows"] == 1
