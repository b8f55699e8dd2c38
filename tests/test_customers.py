import datetime as dt
import re

from pyspark.sql import functions as F
from riskframe.operators import customers
from riskframe.sources.ledger import coerce_ledger


def _edge_ledger(spark):
    # Hand-made ledger: times cover night, weekend and a row without an account.
    rows = [
        ("t1", "a", "2024-01-01T22:00:00Z", 100.0, 0),
        ("t2", "a", "2024-01-06T04:59:00Z", -40.0, 1),
        ("t3", "a", "2024-01-07 05:00:00", 300.0, 0),
        ("t4", "b", "2024-01-09T23:30:00Z", 50.0, 0),
        ("t5", None, "2024-01-10T00:30:00Z", 10.0, 0),
    ]
    df = spark.createDataFrame(
        rows, "transaction_id string, account_id string, transaction_start_time string, amount double, fraud_result int"
    )
    return coerce_ledger(df)


def test_rfm_edge_cases(spark):
    out = {r.account_id: r for r in customers.rfm(_edge_ledger(spark)).collect()}
    assert set(out) == {"a", "b"}
    assert out["a"].recency_days == 2 and out["b"].recency_days == 0
    assert out["a"].frequency == 3 and out["a"].monetary_total == 360.0
    assert abs(out["a"].monetary_std - 170.8801) < 1e-4
    assert out["b"].monetary_std == 0.0


def test_behaviour_edge_cases(spark):
    out = {r.account_id: r for r in customers.customer_behaviour(_edge_ledger(spark)).collect()}
    a, b = out["a"], out["b"]
    assert a.days_since_first_tx == 5 and a.recency_days == 2
    assert abs(a.night_transaction_ratio - 2 / 3) < 1e-12 and abs(a.weekend_transaction_ratio - 2 / 3) < 1e-12
    assert a.most_common_hour == 4 and a.most_common_day == 1
    assert abs(a.fraud_rate - 1 / 3) < 1e-12 and a.fraud_count == 1
    assert b.most_common_hour == 23 and b.most_common_day == 9 and b.night_transaction_ratio == 1.0


def test_reference_time_is_one_scan_and_fails_without_any_time(spark):
    import pytest

    ledger = spark.createDataFrame([("t1", "a", None, 5.0), ("t2", "b", None, 7.0)],
                                   "transaction_id string, account_id string, transaction_start_time timestamp, amount double")
    with pytest.raises(Exception, match="no valid transaction time"):
        customers.rfm(ledger).collect()
    timed = ledger.withColumn("transaction_start_time", F.lit(dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)))
    plan = customers.rfm(timed)._jdf.queryExecution().executedPlan().toString()
    assert len(set(re.findall(r"Subquery subquery#(\d+)", plan))) == 1
