"""Jobs over the tables of a data folder, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.jobs.tables import table
from riskframe.llm import byte_level, prefix_bpe, token_store, toxicity
from riskframe.llm.decontamination import find_contaminated
from riskframe.llm.html_text import extract_text
from riskframe.llm.near_duplicates import document_classes
from riskframe.llm.nearest_vectors import nearest_neighbours
from riskframe.llm.quality_classifier import score_documents
from riskframe.llm.quality_rules import judge_documents
from riskframe.llm.secret_scan import scan_documents
from riskframe.llm.url_filter import judge_urls
from riskframe.session import output_dir


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    coded = prefix_bpe.encode_texts(table(spark, data_dir, "documents"), byte_level.tokenizer_text())
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def store_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids, closed by the end id 2, to a token store, and check what it gives back."""
    path = output_dir(spark, "token_store")
    token_store.write_store(table(spark, data_dir, "documents"), path, byte_level.tokenizer_text(), end_id=2)
    return token_store.read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether it meets the rules of its language and source."""
    return judge_documents(table(spark, data_dir, "documents"), output_dir(spark, "quality_rules"))


URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(table(spark, data_dir, "pages"), URL_RULES, output_dir(spark, "url_filter"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the share of the item it has."""
    docs, items = table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    return find_contaminated(docs, items, output_dir(spark, "benchmark_leaks"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(table(spark, data_dir, "pages"))


HELD_OUT = "crc32(cast(doc_id AS string)) % 4 = 2"
"""The quarter of the documents whose labels no model learns from."""
TOXIC_SCORE = 0.3


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.train(docs, table(spark, data_dir, "labels"), ~F.expr(HELD_OUT))
    scored = toxicity.score_texts(docs.select("doc_id", "text"), model)
    held_out = F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies each document belongs to."""
    return document_classes(table(spark, data_dir, "documents"), output_dir(spark, "near_duplicates"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate for a secret in the documents, with the forest's verdict."""
    return scan_documents(table(spark, data_dir, "documents"), output_dir(spark, "secrets"), path_col="source")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document, learnt from few labels."""
    return score_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), output_dir(spark, "quality_scores"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, output_dir(spark, "nearest_vectors"))
