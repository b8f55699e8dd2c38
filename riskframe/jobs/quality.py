"""Data-quality jobs over the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.jobs.tables import ledger, raw_ledger, table
from riskframe.operators import quality

DELIVERY = ("transaction_id", "received_at")
"""Ledger rows that agree in these are copies of one delivery, equal in every column."""


def structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and missing required columns of the ledger as delivered."""
    return quality.structure_check(raw_ledger(spark, data_dir))


def type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered column types against the expected ones, every mismatch reported."""
    return quality.type_check(raw_ledger(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share per column with nulls, flagging shares above 50 %."""
    return quality.missing_values(ledger(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows over all columns and over the transaction key."""
    return quality.duplicate_rows(ledger(spark, data_dir), {"all": DELIVERY, "transaction_id": ["transaction_id"]})


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the 1.5 IQR fences per numeric column (exact quartiles)."""
    return quality.outliers_iqr(ledger(spark, data_dir))


def outliers_iqr_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the 1.5 IQR fences per numeric column, quartiles approximate (bounded memory)."""
    return quality.outliers_iqr(ledger(spark, data_dir), approx=True)


def outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values more than three sample standard deviations from the mean per numeric column."""
    return quality.outliers_zscore(ledger(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud flag class counts and shares, warning on a very rare class."""
    return quality.class_distribution(ledger(spark, data_dir))


def collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric column pairs with |r| above 0.7."""
    return quality.collinear_pairs(ledger(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-line health summary of the ledger."""
    return quality.quality_summary(ledger(spark, data_dir), row_key=DELIVERY)


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile annotated with the data dictionary's definitions."""
    return quality.data_dictionary(ledger(spark, data_dir), table(spark, data_dir, "variable_definitions"))
