"""Quality rules whose thresholds follow the documents of each language and source.

A fixed cutoff that suits one source rejects another's ordinary pages.  Here every
(language, source) keeps a quantile sketch of each signal, and a document is rejected where it
lies far outside its own group's ordinary range.  Sketches merge: groups with few documents use
their language's, and languages with few documents use that of the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.words import SPACES, bind, window_hashes, words, words_in_repeats

REPEAT_WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
SPREADS = 6.0
"""How many times the distance from the low quantile to the median a document may lie above the median."""
LEAST_DOCS = 300
"""Documents a group needs for thresholds of its own."""
SLACK = {"symbols_per_word": 0.03, "dup_line_share": 0.05, "repeat_share": 0.05, "chars_per_word": 0.5}
"""Signals, and the least distance counted from the low quantile to the median: many groups have a plain zero for both."""
SKETCH_K = 400


def text_signals(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", by: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Counts over each whole text: one row per document, null text as empty, null groups as ''.

    ``n_words``; ``word_chars``; ``n_symbols``; ``n_dup_lines`` (lines with a word that equal an
    earlier line); ``n_repeat_words`` (words in 8-word windows that occur twice or more).
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(SPACES.replace("[", "[^")))
    counted = docs.select(
        docs[id_col].alias("id"),
        *(F.coalesce(docs[c].cast("string"), F.lit("")).alias(f"by{k}") for k, c in enumerate(by)),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        bind(
            words(text),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                words_in_repeats(window_hashes(w, REPEAT_WINDOW), REPEAT_WINDOW).cast("long").alias("n_repeat_words"),
            ),
        ).alias("w"),
    )
    return counted.select("*", "w.*").drop("w")


def _signals() -> dict[str, Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / n,
        "dup_line_share": F.col("n_dup_lines") * 10 / n,
        "repeat_share": F.col("n_repeat_words") / n,
        "chars_per_word": F.col("word_chars") / n,
    }


def group_limits(signals: DataFrame, groups: list[str]) -> DataFrame:
    """The highest ordinary value of each signal for every group, from merged quantile sketches.

    ``groups`` goes from the widest column, the same for all documents, to the narrowest.
    """
    own = signals.where(~F.col("base_failed")).groupBy(*groups).agg(
        F.count("*").alias("n0"),
        *(F.kll_sketch_agg_double(value.cast("double"), F.lit(SKETCH_K)).alias(f"{name}0") for name, value in _signals().items()),
    )
    levels = own
    for level in range(1, len(groups)):
        wider = groups[: len(groups) - level]
        merged = own.groupBy(*wider).agg(
            F.sum("n0").alias(f"n{level}"), *(F.kll_merge_agg_double(f"{name}0", F.lit(SKETCH_K)).alias(f"{name}{level}") for name in SLACK)
        )
        levels = levels.join(merged, wider)

    def limit(name: str) -> Column:
        sketch = F.coalesce(
            *(F.when(F.col(f"n{k}") >= LEAST_DOCS, F.col(f"{name}{k}")) for k in range(len(groups) - 1)), F.col(f"{name}{len(groups) - 1}")
        )
        middle, low = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.1))
        return (middle + SPREADS * F.greatest(middle - low, F.lit(SLACK[name]))).alias(f"{name}_limit")

    return levels.select(*groups, *(limit(name) for name in SLACK))


def judge_documents(docs: DataFrame, scratch: str, id_col: str = "doc_id", text_col: str = "text", by: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated windows.  The others
    are kept unless a signal exceeds the limit of their group.  ``scratch`` is a new folder all
    executors reach; the counts are written there once, and both passes read them.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    text_signals(docs, id_col, text_col, by).withColumns({"base_failed": failed, "corpus": F.lit(0)}).write.parquet(f"{scratch}/signals")
    signals = docs.sparkSession.read.parquet(f"{scratch}/signals")
    groups = ["corpus", *(f"by{k}" for k in range(len(by)))]
    group_limits(signals, groups).write.parquet(f"{scratch}/limits")
    limits = docs.sparkSession.read.parquet(f"{scratch}/limits")
    ordinary = F.lit(True)
    for name, value in _signals().items():
        ordinary = ordinary & F.coalesce(value <= F.col(f"{name}_limit"), F.lit(True))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = signals.join(limits, groups, "left")
    return judged.select(F.col("id").alias(id_col), *counts, "base_failed", (~F.col("base_failed") & ordinary).alias("kept"))
