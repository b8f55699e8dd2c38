"""Seeded split, sample and fold jobs over the ledger's transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.jobs.tables import ledger
from riskframe.operators import splits


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions split 80/20 with an exact test size (seed 42)."""
    return splits.train_test_split(ledger(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions split 80/20 keeping exact per-class test counts of the fraud flag."""
    return splits.stratified_split(ledger(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded sample of 1,000 ledger rows without replacement."""
    return splits.sample_rows(ledger(spark, data_dir), 1000)


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five class-stratified folds of the training transactions."""
    return splits.cv_folds(splits.stratified_split(ledger(spark, data_dir)))
