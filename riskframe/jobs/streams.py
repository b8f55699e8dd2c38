"""Streaming jobs over a data folder: each run gets fresh output and checkpoint folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.jobs.scoring import default_scorer
from riskframe.jobs.tables import table_path
from riskframe.session import output_dir
from riskframe.streaming import rfm_stream as rfm_streaming
from riskframe.streaming import score_stream as score_streaming
from riskframe.streaming.ledger_stream import ingest_stream


def ledger_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger into the typed ledger table (checkpointed, exactly once)."""
    out = output_dir(spark, "ledger_stream")
    ingest_stream(spark, table_path(data_dir, "ledger"), out + "/table", out + "/checkpoint")
    return spark.read.parquet(out + "/table")


def rfm_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer RFM kept current from the ledger stream."""
    out = output_dir(spark, "rfm_stream")
    rfm_streaming.run_rfm_stream(spark, table_path(data_dir, "ledger"), out + "/table", out + "/checkpoint")
    return rfm_streaming.current_rfm(spark, out + "/table")


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous scoring of the request table with the production model; rejects kept beside."""
    out = output_dir(spark, "score_stream")
    score_streaming.run_score_stream(spark, table_path(data_dir, "score_requests"), out + "/table",
                                     out + "/checkpoint", default_scorer())
    return score_streaming.scores(spark, out + "/table")
