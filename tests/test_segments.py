import numpy as np
import pytest
from riskframe.jobs.tables import ledger
from riskframe.operators import customers, segments


def test_published_cluster_means_pick_second(spark):
    # Three clusters with the published mean frequency and monetary totals.
    rfm = spark.createDataFrame(
        [("a", 25.2, 218703.79), ("b", 5.6, 127504.93), ("c", 30893.0, -27750000.0)],
        "account_id string, frequency double, monetary_total double",
    )
    clusters = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2)], "account_id string, cluster int")
    rows = {r.cluster: r for r in segments.cluster_scores(rfm, clusters).collect()}
    assert [round(rows[c].score, 4) for c in (0, 1, 2)] == [1.0006, 0.9967, 1.0]
    assert [rows[c].is_high_risk for c in (0, 1, 2)] == [False, True, False]


def _points(spark, folder):
    return segments.rfm_space(customers.rfm(ledger(spark, folder)))


def test_kmeans_laws(spark, sf001):
    points = _points(spark, sf001)
    assigned, centers, inertia = segments.kmeans(points)
    pdf = points.join(assigned, "account_id").toPandas()
    x = pdf[list(segments.SCALED)].to_numpy()
    labels = pdf["cluster"].to_numpy()
    assert set(labels) <= {0, 1, 2}
    means = np.array([x[labels == j].mean(axis=0) for j in sorted(set(labels))])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), labels]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    assert [tuple(m) for m in means] == sorted(tuple(m) for m in means)
    assert abs(inertia - ((x - means[labels]) ** 2).sum()) < 1e-6 * max(1.0, inertia)


def test_kmeans_ignores_partitioning(spark, sf001):
    points = _points(spark, sf001)
    a = sorted(tuple(r) for r in segments.kmeans(points)[0].collect())
    b = sorted(tuple(r) for r in segments.kmeans(points.repartition(7).sortWithinPartitions("x_monetary"))[0].collect())
    assert a == b


def test_conflicting_labels_fail(spark):
    tx = spark.createDataFrame([("t1", "a")], "transaction_id string, account_id string")
    labels = spark.createDataFrame([("a", 0), ("a", 1)], "account_id string, is_high_risk int")
    with pytest.raises(Exception, match="conflicting labels"):
        segments.attach_labels(tx, labels).collect()


def test_scaling_statistics_are_one_subquery(spark):
    import datetime as dt
    import re

    ledger = spark.createDataFrame(
        [("t1", "a", dt.datetime(2024, 1, 1), 5.0), ("t2", "a", dt.datetime(2024, 1, 3), 7.0),
         ("t3", "b", dt.datetime(2024, 1, 2), -2.0)],
        "transaction_id string, account_id string, transaction_start_time timestamp, amount double")
    rfm = customers.rfm(ledger, reference=customers.time_literal(dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)))
    space = segments.rfm_space(rfm)
    assert space.count() == 2
    plan = space._jdf.queryExecution().executedPlan().toString()
    assert len(set(re.findall(r"Subquery subquery#(\d+)", plan))) == 1
