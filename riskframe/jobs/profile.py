"""Exploratory profile jobs over the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.jobs.tables import ledger
from riskframe.operators import profile, quality


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, role and non-null count of every ledger column."""
    return profile.column_overview(ledger(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, extremes and exact quartiles of each numeric column."""
    return profile.numeric_summary(ledger(spark, data_dir))


def numeric_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """numeric_summary with approximate quartiles (rank error under 1 %)."""
    return profile.numeric_summary(ledger(spark, data_dir), approx=True)


def skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncorrected and bias-corrected skewness of each numeric column."""
    return profile.skewness(ledger(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins per numeric column."""
    return profile.histogram(ledger(spark, data_dir))


def density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Gaussian KDE of each numeric column on a 1,000-point grid."""
    return profile.density(ledger(spark, data_dir))


def density_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned (approximate) Gaussian KDE for very large inputs."""
    return profile.density_binned(ledger(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent levels of each categorical column."""
    return profile.top_categories(ledger(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r for every ordered pair of numeric columns."""
    return quality.correlation_matrix(ledger(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of each numeric column."""
    return profile.box_stats(ledger(spark, data_dir))
