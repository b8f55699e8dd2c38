"""The model run log: one row per logged training run, append-only.

Registering a model appends a row; the "current" production model is a query over the
log (highest version per model and stage), never an in-place update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_LOG_COLUMNS = ("run_id", "model_name", "version", "stage", "params", "cv_roc_auc", "logged_at", "artifact_path")


def latest_promoted(runs: DataFrame) -> DataFrame:
    """Per (model_name, stage) of registered runs: the highest version with its run id, path and log time."""
    registered = runs.dropDuplicates().where(F.col("stage").isNotNull())
    best = F.max_by(F.struct("version", "run_id", "artifact_path", "logged_at"), "version")
    return registered.groupBy("model_name", "stage").agg(best.alias("b")).select(
        "model_name", "stage", F.col("b.version").cast("int").alias("version"), F.col("b.run_id").alias("run_id"),
        F.col("b.artifact_path").alias("artifact_path"), F.col("b.logged_at").alias("logged_at"))


def promotion_record(runs: DataFrame, winner: DataFrame) -> DataFrame:
    """The registry row that promotes ``winner`` (one row: run_id, model_name, roc_auc) to Production.

    version = 1 + the highest version logged for that model name (1 when none).
    """
    distinct_runs = runs.dropDuplicates()
    top_version = distinct_runs.groupBy("model_name").agg(F.max("version").alias("__top"))
    paths = distinct_runs.groupBy("run_id").agg(F.first("artifact_path", ignorenulls=True).alias("artifact_path"))
    return (
        winner.join(top_version, "model_name", "left")
        .join(paths, "run_id", "left")
        .select(
            "model_name", "run_id",
            (F.coalesce(F.col("__top"), F.lit(0)) + 1).cast("int").alias("version"),
            F.lit("Production").alias("stage"),
            "artifact_path",
            F.col("roc_auc").cast("double").alias("roc_auc"),
        )
    )
