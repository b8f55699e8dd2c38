"""Evaluation and model-registry jobs over held-out scores and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.jobs.tables import table
from riskframe.operators import evaluation
from riskframe.session import output_dir
from riskframe.sources import runs


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 per model run at threshold 0.5."""
    return evaluation.classification_metrics(table(spark, data_dir, "holdout_scores"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC per model run."""
    return evaluation.roc_auc(table(spark, data_dir, "holdout_scores"))


def model_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed risk per model run and score band, with Gini and Kolmogorov-Smirnov statistics."""
    return evaluation.score_bands(table(spark, data_dir, "holdout_scores"))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model runs ranked by held-out ROC-AUC, with the winner marked."""
    return evaluation.leaderboard(table(spark, data_dir, "holdout_scores"))


def latest_promoted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest registered version per model name and stage."""
    return runs.latest_promoted(table(spark, data_dir, "model_runs"))


def promote_best_model(spark: SparkSession, data_dir: str, run_log: str | None = None) -> DataFrame:
    """Append a Production registration of the leaderboard winner to the run log and return it.

    ``run_log`` is the log's folder, read and appended to.  Without it a new log is started from
    the delivered ``model_runs``, which stay as they are.
    """
    log = spark.read.parquet(run_log) if run_log else table(spark, data_dir, "model_runs")
    board = evaluation.leaderboard(table(spark, data_dir, "holdout_scores"))
    winner = board.where("is_best").select("run_id", "model_name", "roc_auc")
    out = output_dir(spark, "promotion")
    if not run_log:
        run_log = f"{out}/run_log"
        log.write.parquet(run_log)
    own = log.groupBy("run_id").agg(*(F.first(c, ignorenulls=True).alias(c) for c in ("params", "cv_roc_auc")))
    runs.promotion_record(log, winner).join(own, "run_id", "left").write.parquet(f"{out}/record")
    promoted = spark.read.parquet(f"{out}/record")
    promoted.withColumn("logged_at", F.current_timestamp()).select(*runs.RUN_LOG_COLUMNS).write.mode("append").parquet(run_log)
    return promoted.select("model_name", "run_id", "version", "stage", "artifact_path", "roc_auc")
