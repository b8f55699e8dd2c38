"""Quality scores by co-training a text view and a metadata view.

Few documents have labels.  One classifier sees only the text, the other only what is known
about the page; each labels the documents it is sure of for the other, over several rounds.
The text view is a logistic regression over all of them.  The metadata view adds up the log odds of values such as a source, from counts over all documents: every source
has a weight of its own, and one with few documents stays near the mean.  The two views are then
calibrated and combined on labelled documents that neither was fitted on.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.quality_rules import text_signals

ROUNDS = 3
SURE = 0.97
"""Probability from which a view passes its label on."""
PRIOR = 4.0
"""Documents of average quality that every count starts from."""
KEPT_SCORE = 0.3

TEXT_FEATURES = {
    "symbols": "ln(1 + 20 * n_symbols / n)",
    "repeats": "n_repeat_words / n",
    "dup_lines": "least(1, 10 * n_dup_lines / n)",
    "word_length": "least(30, word_chars / n)",
    "capitals": "n_capitals / greatest(1, word_chars)",
    "size": "ln(n)",
    "very_short": "cast(n_words < 20 AS double)",
}


def _views(docs: DataFrame, id_col: str, text_col: str, meta_cols: tuple[str, ...]) -> DataFrame:
    """``id``, the text measures, and ``meta``, the metadata as texts (null: empty)."""
    capitals = F.length(F.regexp_replace(F.coalesce(docs[text_col], F.lit("")), r"\P{Lu}+", ""))
    signals = text_signals(docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), *(docs[c] for c in meta_cols), capitals.alias("_capitals")),
                           "id", "text", (*meta_cols, "_capitals"))
    named = signals.withColumn("n_capitals", F.col(f"by{len(meta_cols)}").cast("long")).withColumn("n", F.greatest("n_words", F.lit(1)))
    meta = F.array(*(F.coalesce(F.col(f"by{k}").cast("string"), F.lit("")) for k in range(len(meta_cols)))).cast("array<string>")
    return named.select("id", *(F.expr(e).cast("double").alias(name) for name, e in TEXT_FEATURES.items()), meta.alias("meta"))


def _regression(rows: DataFrame, columns: tuple[str, ...], label: str, shrink: float) -> Column:
    """Log odds by a logistic regression on all rows with a label."""
    known = VectorAssembler(inputCols=list(columns), outputCol="features").transform(rows.where(F.col(label).isNotNull()))
    model = LogisticRegression(labelCol=label, regParam=shrink, maxIter=15, tol=1e-3).fit(known.select("features", label))
    return sum((F.col(c) * float(w) for c, w in zip(columns, model.coefficients, strict=True)), F.lit(float(model.intercept)))


def _odds(good: int | None, n: int | None) -> float:
    """Odds of a good document, finite for every count."""
    return ((good or 0) + 0.5) / ((n or 0) - (good or 0) + 0.5)


class _MetaView:
    """Log odds for each value of each metadata column, kept as a table."""

    def __init__(self, rows: DataFrame, path: str):
        seen = rows.where("told IS NOT NULL").select("told", F.posexplode("meta").alias("place", "value"))
        seen.groupBy("place", "value").agg(F.sum("told").alias("good"), F.count("*").alias("n")).write.parquet(path)
        counts = rows.sparkSession.read.parquet(path)
        mean = _odds(*counts.where("place = 0").agg(F.sum("good"), F.sum("n")).first())
        share = mean / (1 + mean)
        odds = (F.col("good") + PRIOR * share) / (F.col("n") - F.col("good") + PRIOR * (1 - share))
        self.constant = math.log(mean)
        self.weights = counts.select("place", "value", F.log(odds / mean).alias("weight"))

    def add_margin(self, rows: DataFrame, n_columns: int) -> DataFrame:
        for k in range(n_columns):
            known = self.weights.where(F.col("place") == k).select(F.col("value").alias(f"value{k}"), F.col("weight").alias(f"weight{k}"))
            rows = rows.join(known, F.get("meta", F.lit(k)) == F.col(f"value{k}"), "left")
        parts = (F.coalesce(f"weight{k}", F.lit(0.0)) for k in range(n_columns))
        return rows.withColumn("by_meta", sum(parts, F.lit(self.constant)))


def _told(margin: str) -> Column:
    """A document's own label, else the one a view is sure of; null for those kept for the combination."""
    limit = math.log(SURE / (1 - SURE))
    guess = F.when(F.col(margin) >= limit, 1).when(F.col(margin) <= -limit, 0)
    return F.when(~F.col("apart"), F.coalesce("label", guess))


def score_documents(
    docs: DataFrame, labels: DataFrame, scratch: str, id_col: str = "doc_id", text_col: str = "text",
    meta_cols: tuple[str, ...] = ("lang", "source"), label_col: str = "quality",
) -> DataFrame:
    """One row per document: ``id_col``, ``score`` (higher: better), ``kept``.

    Null texts and null metadata count as empty.  Repeated documents each get a row; of several
    labels for a key the lowest counts.  Without labels of both classes every document scores 1.
    Other columns are ignored.  ``scratch`` is a new folder all executors reach.
    """
    spark = docs.sparkSession
    marked = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")).where("id IS NOT NULL AND label IN (0, 1)")
    _views(docs, id_col, text_col, meta_cols).join(marked.groupBy("id").agg(F.min("label").alias("label")), "id", "left").write.parquet(f"{scratch}/views")
    views = spark.read.parquet(f"{scratch}/views")
    apart = F.pmod(F.xxhash64("id"), F.lit(3)) == 0
    labelled = views.where("label IS NOT NULL").select(apart.alias("apart"), "label").distinct().collect()
    if len({r["label"] for r in labelled}) < 2:
        return views.select(F.col("id").alias(id_col), F.lit(1.0).alias("score"), F.lit(True).alias("kept"))
    spared = len(labelled) == 4  # both classes on both sides
    rows = views.withColumn("apart", apart & F.col("label").isNotNull() if spared else F.lit(False))

    measures = tuple(TEXT_FEATURES)
    by_text = _regression(rows.where(~F.col("apart")), measures, "label", 1e-2)
    for k in range(ROUNDS):
        by_meta = _MetaView(rows.withColumn("by_text", by_text).withColumn("told", _told("by_text")), f"{scratch}/meta{k}")
        by_text = _regression(by_meta.add_margin(rows, len(meta_cols)).withColumn("told", _told("by_meta")), measures, "told", 1e-2)

    margins = ("by_text", "by_meta")
    scored = by_meta.add_margin(rows.withColumn("by_text", by_text), len(meta_cols))
    scored = scored.withColumns({c: F.greatest(F.lit(-10.0), F.least(F.lit(10.0), F.col(c))) for c in margins})
    score = 1 / (1 + F.exp(-_regression(scored.where("apart") if spared else scored, margins, "label", 1e-3)))
    return scored.select(F.col("id").alias(id_col), score.alias("score"), (score >= KEPT_SCORE).alias("kept"))
