"""Continuous scoring of risk requests with a reject output.

Requests are validated, then deduplicated by request id in the stream's state (a retry
of an answered request adds nothing), then each micro-batch writes its scores and rejects
to folders named by the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.scoring import LogisticScorer, validate_requests
from riskframe.session import stream_location

REQUEST_SCHEMA = "request_id bigint, received_at timestamp, body string"


def run_score_stream(spark: SparkSession, source: str, out: str, checkpoint: str, scorer: LogisticScorer,
                     files_per_batch: int | None = None, retry_horizon: str | None = None) -> None:
    """Score everything available, then stop; call again to resume from the checkpoint.

    By default every request id ever answered stays in the deduplication state, so a retry
    is recognised however late it comes.  With ``retry_horizon`` (e.g. ``"7 days"``) ids
    are forgotten once the arrival-time watermark passes them, which bounds the state for
    unbounded streams.
    """
    folder, options = stream_location(spark, source)
    reader = spark.readStream.schema(REQUEST_SCHEMA).options(**options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    checked = validate_requests(reader.parquet(folder))
    if retry_horizon:
        checked = checked.withWatermark("received_at", retry_horizon).dropDuplicatesWithinWatermark(["request_id"])
    else:
        checked = checked.dropDuplicates(["request_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            scored = scorer.transform(batch.where("accepted")).select(
                "request_id", "risk_probability", "risk_class", "is_high_risk")
            scored.write.mode("overwrite").parquet(f"{out}/scores/batch_id={batch_id}")
            batch.where(~F.col("accepted")).select("request_id", "reason").write.mode("overwrite").parquet(
                f"{out}/rejects/batch_id={batch_id}")
        finally:
            batch.unpersist()

    query = (
        checked.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def scores(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/scores").drop("batch_id")


def rejects(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/rejects").drop("batch_id")
