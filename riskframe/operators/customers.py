"""Per-customer aggregates of the ledger: RFM and behaviour features.

Both are one ``groupBy(account)`` with algebraic aggregates, so Spark combines partial
results map-side before the shuffle: a hot account holding a third of all rows costs no
more shuffle than any other.  The reference time is a scalar subquery (one extra,
single-column pass over the event time), so the result stays a single lazy plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.time import elapsed_days, is_night, utc_date, utc_hour, utc_weekday

RFM_COLUMNS = (
    "recency_days",
    "last_transaction_date",
    "frequency",
    "monetary_total",
    "monetary_mean",
    "monetary_max",
    "monetary_std",
)

BEHAVIOUR_FEATURES = (
    "total_transactions",
    "total_amount",
    "mean_amount",
    "std_amount",
    "max_amount",
    "min_amount",
    "fraud_count",
    "fraud_rate",
    "most_common_hour",
    "most_common_day",
    "days_since_first_tx",
    "recency_days",
    "night_transaction_ratio",
    "weekend_transaction_ratio",
)


def reference_time(ledger: DataFrame, time_col: str = "transaction_start_time") -> Column:
    """Latest non-null event time over all rows (null accounts included), as a scalar subquery.

    Any row that uses it fails when the ledger has no valid time at all.
    """
    ref = ledger.select(F.max(time_col)).scalar()
    # One reference to the subquery: each mention would be planned (and scanned) again.
    return F.coalesce(ref, F.raise_error(F.lit("ledger has no valid transaction time")).cast("timestamp"))


def time_literal(value: dt.datetime | int) -> Column:
    """A fixed reference time, given as an aware datetime or as epoch microseconds."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        value = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(int(value)))


def rfm(
    ledger: DataFrame,
    customer_col: str = "account_id",
    time_col: str = "transaction_start_time",
    amount_col: str = "amount",
    id_col: str = "transaction_id",
    reference: Column | None = None,
) -> DataFrame:
    """Recency, frequency and monetary figures per non-null customer.

    recency_days = floor of days from the customer's last event to the reference time
    (default: the latest event time in the ledger); frequency counts non-null ids; the
    monetary figures are over signed non-null amounts (total 0 and std 0 when undefined).
    """
    ref = reference if reference is not None else reference_time(ledger, time_col)
    amount = F.col(amount_col)
    per_customer = (
        ledger.where(F.col(customer_col).isNotNull())
        .groupBy(customer_col)
        .agg(
            F.max(time_col).alias("last_transaction_date"),
            F.count(id_col).alias("frequency"),
            F.coalesce(F.sum(amount), F.lit(0.0)).alias("monetary_total"),
            F.avg(amount).alias("monetary_mean"),
            F.max(amount).alias("monetary_max"),
            F.coalesce(F.stddev_samp(amount), F.lit(0.0)).alias("monetary_std"),
        )
    )
    return per_customer.select(
        customer_col,
        elapsed_days("last_transaction_date", ref).alias("recency_days"),
        "last_transaction_date",
        "frequency",
        "monetary_total",
        "monetary_mean",
        "monetary_max",
        "monetary_std",
    )


def customer_behaviour(
    ledger: DataFrame,
    customer_col: str = "account_id",
    time_col: str = "transaction_start_time",
    amount_col: str = "amount",
    fraud_col: str = "fraud_result",
    reference: Column | None = None,
) -> DataFrame:
    """Fourteen behaviour features per non-null customer (counts, amounts, fraud, habits, tenure).

    Modal hour and day of month are the most frequent among non-null times, smallest on
    ties; night is 22:00-04:59 UTC and weekend Saturday/Sunday, both as shares of all rows.
    """
    ref = reference if reference is not None else reference_time(ledger, time_col)
    ts = F.col(time_col)
    hour = utc_hour(ts)
    amount = F.col(amount_col)
    per_customer = (
        ledger.where(F.col(customer_col).isNotNull())
        .groupBy(customer_col)
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_amount"),
            F.avg(amount).alias("mean_amount"),
            F.coalesce(F.stddev_samp(amount), F.lit(0.0)).alias("std_amount"),
            F.max(amount).alias("max_amount"),
            F.min(amount).alias("min_amount"),
            F.coalesce(F.sum(F.col(fraud_col).cast("bigint")), F.lit(0).cast("bigint")).alias("fraud_count"),
            F.avg(F.col(fraud_col).cast("double")).alias("fraud_rate"),
            F.mode(hour, deterministic=True).alias("most_common_hour"),
            F.mode(F.dayofmonth(utc_date(ts)), deterministic=True).alias("most_common_day"),
            F.min(ts).alias("_first"),
            F.max(ts).alias("_last"),
            F.count_if(is_night(hour)).alias("_night"),
            F.count_if(utc_weekday(ts) >= 5).alias("_weekend"),
        )
    )
    n = F.col("total_transactions").cast("double")
    return per_customer.select(
        customer_col,
        "total_transactions",
        "total_amount",
        "mean_amount",
        "std_amount",
        "max_amount",
        "min_amount",
        "fraud_count",
        "fraud_rate",
        F.col("most_common_hour").cast("int").alias("most_common_hour"),
        F.col("most_common_day").cast("int").alias("most_common_day"),
        elapsed_days("_first", "_last").alias("days_since_first_tx"),
        elapsed_days("_last", ref).alias("recency_days"),
        (F.col("_night") / n).alias("night_transaction_ratio"),
        (F.col("_weekend") / n).alias("weekend_transaction_ratio"),
    )


DAY_MICROS, HOUR_MICROS = 86_400_000_000, 3_600_000_000
HISTORY_DAYS = (30, 60, 90)


def history_features(ledger: DataFrame, days: tuple[int, ...] = HISTORY_DAYS) -> DataFrame:
    """Each transaction with its account's recency, frequency and monetary totals just before it.

    A transaction delivered again counts once, as first received; those without an account or a
    time are left out.  Only strictly earlier transactions count, so later ones never change a row.

    What an account had done up to any moment is a running sum, and a period is the difference
    of two.  Sums run within each hour of an account and over its hours, so that an account with
    a large share of the ledger is spread over many tasks.  There are several moments for each
    transaction, so their sums outgrow the size that Spark expects of them; they are joined by
    sorting, which keeps them off the driver.
    """
    fields = ("account_id", "transaction_start_time", "amount", "fraud_result")
    first = ledger.groupBy("transaction_id").agg(F.min(F.struct("received_at", *fields)).alias("t")).select("transaction_id", "t.*")
    known = first.where("account_id is not null and transaction_start_time is not null").withColumn("time", F.unix_micros("transaction_start_time"))

    def mark(back: int | None):
        """A moment: the transaction itself (no ``back``), or a look at the sums so many days before it."""
        own = back is None
        return F.struct(
            F.lit(back).cast("int").alias("back"),
            (F.col("time") - (back or 0) * DAY_MICROS).alias("at"),
            F.lit(int(own)).cast("long").alias("n"),
            (F.col("amount").try_cast("decimal(28,6)") if own else F.lit(None).cast("decimal(28,6)")).alias("total"),
            F.when(F.lit(own), F.col("time")).alias("latest"),
            F.when(F.lit(back == 0), F.struct(*fields, "time")).alias("row"),
        )

    marks = known.select("transaction_id", F.col("account_id").alias("account"), F.inline(F.array(*map(mark, (None, 0, *days)))))
    marks = marks.withColumn("hour", F.floor(F.col("at") / HOUR_MICROS))
    sums = {"n": F.sum, "total": F.sum, "latest": F.max}
    in_hour = Window.partitionBy("account", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    hours_before = Window.partitionBy("account").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = marks.groupBy("account", "hour").agg(*(add(c).alias(c) for c, add in sums.items())).select(
        "account", "hour", *(add(c).over(hours_before).alias(f"{c}_hours") for c, add in sums.items())
    )
    looks = marks.select("transaction_id", "account", "hour", "back", "row", *(add(c).over(in_hour).alias(c) for c, add in sums.items()))
    seen = looks.where("back is not null").join(hours.hint("merge"), ["account", "hour"]).select(
        "transaction_id", "back", "row", F.greatest("latest", "latest_hours").alias("latest"),
        *((F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_hours", F.lit(0))).alias(c) for c in ("n", "total")),
    )

    def within(c: str, d: int):
        return F.sum(F.when(F.col("back") == 0, F.col(c)).when(F.col("back") == d, -F.col(c)))

    rows = seen.groupBy("transaction_id").agg(
        F.max("row").alias("row"), F.max(F.when(F.col("back") == 0, F.col("latest"))).alias("latest"),
        *(within("n", d).alias(f"frequency_{d}d") for d in days), *(within("total", d).alias(f"total_{d}d") for d in days),
    )
    return rows.select(
        "transaction_id", *(f"row.{f}" for f in fields),
        F.floor((F.col("row.time") - F.col("latest")) / DAY_MICROS).alias("recency_days"),
        *(f"frequency_{d}d" for d in days), *(F.round(F.col(f"total_{d}d").cast("double"), 2).alias(f"monetary_{d}d") for d in days),
    )
