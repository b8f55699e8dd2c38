"""Continuous ingest of the ledger into the typed ledger table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskframe.errors import ValidationError
from riskframe.session import stream_location
from riskframe.sources.ledger import RAW_LEDGER_SCHEMA, coerce_ledger, missing_required


def source_schema(spark: SparkSession, source: str) -> T.StructType:
    """The declared schema restricted to the source's columns; fails on a missing required column."""
    stored = spark.read.parquet(source).schema
    missing = missing_required(stored.fieldNames())
    if missing:
        raise ValidationError(f"ledger stream lacks required columns: {missing}")
    names = set(stored.fieldNames())
    return T.StructType([f for f in RAW_LEDGER_SCHEMA.fields if f.name in names])


def typed_ledger_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    folder, options = stream_location(spark, source)
    reader = spark.readStream.schema(source_schema(spark, source)).options(**options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return coerce_ledger(reader.parquet(folder))


def ingest_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                  files_per_batch: int | None = None, available_now: bool = True):
    """Append the typed stream to ``table``; returns the running query (finished when ``available_now``)."""
    writer = (
        typed_ledger_stream(spark, source, files_per_batch)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start(table)
    if available_now:
        query.awaitTermination()
    return query
