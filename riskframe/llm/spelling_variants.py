"""Spelling variants of words: rare forms one letter away from much more frequent ones.

A word is read as a set of letters with their counts, a binary vector.  One inserted, deleted or
replaced letter changes at most two places of it.  The letters are dealt to ``PARTS`` parts; for
each pair of parts a word has a signature, which is what is left without the letters of the two.
The changed letters of two near words lie in at most two parts, so the words agree in the
signature that leaves those out.  Words are joined by equal signatures and then compared exactly.
"""

from __future__ import annotations

from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = "etaoinshrdlcumwfgypbvkjxqz" + "".join(map(chr, range(0xC0, 0x100)))
"""All letters of a word in lower case, the frequent ones first so that every part gets some."""
WORD = "[A-Za-zÀ-ÿ]+"
PARTS = 7
LEAST_LETTERS = 6
LEAST_COUNT = 5
MUCH_MORE = 5
"""A form occurs at least so many times as often as its variant."""


def lower_case(text: Column) -> Column:
    """The text with A to Z as small letters and all else as it is."""
    return F.translate(text, CAPITALS, CAPITALS.lower())


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``: the words of all texts with at least six letters and five occurrences."""
    runs = F.regexp_extract_all(lower_case(docs[text_col]), F.lit(WORD), F.lit(0))
    words = docs.select(F.explode(F.filter(runs, lambda w: F.length(w) >= LEAST_LETTERS)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)


def near_pairs(words: DataFrame) -> DataFrame:
    """Every two words one letter apart, once: ``a``, ``n_a``, ``b``, ``n_b``.

    What is left of a word keeps its order, since one changed letter doesn't move the others;
    so words of the same letters in another order don't meet.  The signatures take many times the
    space of the stored words, by whose size Spark would send one side to every executor; so both
    sides are sorted and merged.
    """
    parts = [LETTERS[k::PARTS] for k in range(PARTS)]
    left = [F.xxhash64(F.lit(k), F.translate("word", one + other, "")) for k, (one, other) in enumerate(combinations(parts, 2))]
    signed = words.select("word", "n", F.explode(F.array(*left)).alias("signature"))
    a = signed.select("signature", F.col("word").alias("a"), F.col("n").alias("n_a"))
    b = signed.select("signature", F.col("word").alias("b"), F.col("n").alias("n_b"))
    near = (F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1)
    return a.join(b.hint("merge"), (a["signature"] == b["signature"]) & near).select("a", "n_a", "b", "n_b").distinct()


def variant_forms(words: DataFrame) -> DataFrame:
    """Each word with ``n_near``, how many words are near it, and ``form`` and ``form_n``.

    The form is the most frequent near word (ties: the first in code-point order) if it occurs at
    least five times as often as the word; else null.
    """
    pairs = near_pairs(words)
    both = F.array(
        F.struct(F.col("a").alias("word"), F.struct((-F.col("n_b")).alias("less"), F.col("b").alias("form")).alias("near")),
        F.struct(F.col("b").alias("word"), F.struct((-F.col("n_a")).alias("less"), F.col("a").alias("form")).alias("near")),
    )
    best = pairs.select(F.inline(both)).groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
    more = -F.col("best.less") >= MUCH_MORE * F.col("n")
    return words.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(more, F.col("best.form")).alias("form"),
        F.when(more, -F.col("best.less")).alias("form_n"),
    )


def group_variants(docs: DataFrame, scratch: str, text_col: str = "text") -> DataFrame:
    """One row per word of the texts: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``root`` is where the chain of forms ends, alike for all variants of a word; a word without a
    form is its own root.  Null and empty texts have no words, repeated documents count each time,
    and other columns don't matter.  ``scratch`` is a new folder all executors reach.
    """
    spark = docs.sparkSession
    word_counts(docs, text_col).write.parquet(f"{scratch}/words")
    variant_forms(spark.read.parquet(f"{scratch}/words")).write.parquet(f"{scratch}/forms")
    forms = spark.read.parquet(f"{scratch}/forms")
    forms.where("form is not null").select("word", F.col("form").alias("root")).write.parquet(f"{scratch}/roots-0")
    for step in count(1):  # each step doubles how far a root lies from its word
        roots = spark.read.parquet(f"{scratch}/roots-{step - 1}")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        further.write.parquet(f"{scratch}/roots-{step}")
        further = spark.read.parquet(f"{scratch}/roots-{step}")
        if further.where("moved").isEmpty():
            break
    return forms.join(further.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
