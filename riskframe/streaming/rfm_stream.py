"""Per-customer RFM maintained continuously from the ledger stream.

The stream keeps one aggregation state per account (late rows simply update it; nothing
is dropped by a watermark).  Each micro-batch writes the accounts it changed to
``changes/batch_id=<n>``; the current table is the latest change per account, with
recency measured from the latest event time seen in all input (the null-account group
takes part in that maximum, as in the batch job).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.time import elapsed_days
from riskframe.streaming.ledger_stream import typed_ledger_stream


def _aggregate(stream: DataFrame) -> DataFrame:
    amount = F.col("amount")
    return stream.groupBy("account_id").agg(
        F.max("transaction_start_time").alias("last_transaction_date"),
        F.count("transaction_id").alias("frequency"),
        F.sum(amount).alias("monetary_total"),
        F.avg(amount).alias("monetary_mean"),
        F.max(amount).alias("monetary_max"),
        F.stddev_samp(amount).alias("monetary_std"),
    )


def run_rfm_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                   files_per_batch: int | None = None) -> None:
    """Process all available input, then stop; call again after a stop to resume."""

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{out}/changes/batch_id={batch_id}")

    query = (
        _aggregate(typed_ledger_stream(spark, source, files_per_batch))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_changes)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_rfm(spark: SparkSession, out: str) -> DataFrame:
    """The up-to-date RFM table from the change log."""
    changes = spark.read.parquet(f"{out}/changes")
    latest = changes.groupBy("account_id").agg(F.max_by(F.struct(*[c for c in changes.columns if c not in (
        "account_id", "batch_id")]), "batch_id").alias("s")).select("account_id", "s.*")
    ref = latest.select(F.max("last_transaction_date")).scalar()
    return latest.where(F.col("account_id").isNotNull()).select(
        "account_id",
        elapsed_days("last_transaction_date", ref).alias("recency_days"),
        "last_transaction_date",
        F.col("frequency").cast("bigint").alias("frequency"),
        F.coalesce("monetary_total", F.lit(0.0)).alias("monetary_total"),
        "monetary_mean",
        "monetary_max",
        F.coalesce("monetary_std", F.lit(0.0)).alias("monetary_std"),
    )
