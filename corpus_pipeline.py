"""The training-corpus pipeline: from raw documents to token ids.

Each stage takes ``(spark, docs, data_dir)``, works on all that the one before it kept, and is
written as Parquet before the next one reads it.  All but the last return the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.jobs.tables import table
from riskframe.llm import byte_level, decontamination, near_duplicates, prefix_bpe, secret_scan, toxicity
from riskframe.llm.jobs import HELD_OUT, TOXIC_SCORE
from riskframe.session import output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents below the toxicity limit."""
    model = toxicity.train(docs, table(spark, data_dir, "labels"), f"NOT ({HELD_OUT})")
    scored = toxicity.score_texts(docs, model, score_col="_score")
    return scored.where(scored["_score"] < TOXIC_SCORE).drop("_score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_duplicates.drop_near_duplicates(docs, output_dir(spark, "pipeline_near_copies"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, data_dir, "benchmark"), output_dir(spark, "pipeline_leaks"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the secrets in their texts."""
    return secret_scan.mask_secrets(docs, output_dir(spark, "pipeline_secrets"), path_col="source")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return prefix_bpe.encode_texts(docs, byte_level.tokenizer_text()).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; returns the last one's result."""
    docs, folder = table(spark, data_dir, "documents"), output_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
