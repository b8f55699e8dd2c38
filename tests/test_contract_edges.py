"""Edge cases of parsing, encoding, evaluation and segmentation, on small rows made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.errors import ValidationError
from riskframe.operators import  features, segments
from riskframe.plans.reports import validation_report
from riskframe.sources.ledger import typed_ledger


def test_levels_that_differ_in_case_get_columns_of_their_own(spark, tmp_path):
    df = spark.createDataFrame([("AIR",), ("air",), ("bus",), (None,)], "c string")
    out = features.OneHot(["c"], drop_first=False).fit(df).transform(df)
    out.write.parquet(str(tmp_path / "encoded"))
    assert out.columns == ["c_AIR", "c_air_2", "c_bus", "c_nan"]
    assert [sum(map(int, r)) for r in out.collect()] == [1, 1, 1, 1]


def test_a_missing_target_stops_the_report(spark):
    df = spark.createDataFrame([(1.0,)], "amount double")
    with pytest.raises(ValidationError):
        validation_report(df, df)


def test_csv_columns_follow_the_header(spark, tmp_path):
    rows = spark.createDataFrame([("a1", "t1", "5.5")], "account_id string, transaction_id string, amount string")
    rows.write.option("header", True).csv(str(tmp_path / "ledger"))
    got = typed_ledger(spark, str(tmp_path / "ledger"), "csv").first()
    assert (got["transaction_id"], got["account_id"], got["amount"]) == ("t1", "a1", 5.5)


def test_csv_folders_may_have_any_name(spark, tmp_path):
    rows = spark.createDataFrame([("a1", "t1", "5.5")], "account_id string, transaction_id string, amount string")
    rows.write.option("header", True).csv(str(tmp_path / "my ledger+1 %41 {x} [2]" / "day*"))
    assert typed_ledger(spark, str(tmp_path / "my ledger*" / "day*"), "csv").first()["transaction_id"] == "t1"


def test_csv_files_with_their_own_column_order(spark, tmp_path):
    texts = [" a, b ", 'say "x"', "back\\slash", "two\nlines", None]
    rows = spark.createDataFrame([(f"t{k}", t, f"{k}.5") for k, t in enumerate(texts)], "transaction_id string, provider_id string, amount string")
    path = str(tmp_path / "ledger")
    for mode, part in (("overwrite", rows.where("transaction_id < 't2'")), ("append", rows.where("transaction_id >= 't2'").select("amount", "transaction_id", "provider_id"))):
        part.coalesce(1).write.mode(mode).options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    got = {r["transaction_id"]: (r["provider_id"], r["amount"]) for r in typed_ledger(spark, path, "csv").collect()}
    assert got == {f"t{k}": (t, k + 0.5) for k, t in enumerate(texts)}
    rows.select("transaction_id", "amount").write.mode("append").option("header", True).csv(path)
    with pytest.raises(ValidationError):
        typed_ledger(spark, path, "csv")


@pytest.mark.parametrize("n", [60, 9000])
def test_clusters_are_nearest_to_their_own_means(spark, n):
    rng = np.random.default_rng(n)
    points = np.concatenate([rng.normal(m, 0.7, (n // 3, 3)) for m in (-2, 0, 2)])
    df = spark.createDataFrame([(f"a{k}", *map(float, p)) for k, p in enumerate(points)], ["account_id", *segments.SCALED])
    found, centres, _ = segments.kmeans(df)
    joined = df.join(found, "account_id").groupBy("cluster").agg(*(F.avg(c) for c in segments.SCALED)).orderBy("cluster").collect()
    assert np.allclose([list(r)[1:] for r in joined], centres)
    assert np.array_equal(centres[:, 0], np.sort(centres[:, 0]))
    assigned = {r["account_id"]: r["cluster"] for r in found.collect()}
    nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert [assigned[f"a{k}"] for k in range(len(points))] == nearest.tolist()
