"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources.ledger import typed_ledger


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed ledger of a data folder (lazy; nothing is written)."""
    return typed_ledger(spark, table_path(data_dir, "ledger"))


def raw_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "ledger"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
