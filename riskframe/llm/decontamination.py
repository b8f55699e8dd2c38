"""Finding test items inside training documents.

An item is short and a document may be long, so their similarity is tiny although the item is
contained whole.  The search therefore estimates containment: each item keeps a MinHash sketch,
the smallest hashes of its word shingles, and a document is a candidate for an item when it has
enough of them.  How many are enough is set per size class, so that short items, whose sketch is
all they have, are not held to the margin that long ones need.  Candidates are then verified by
the exact share of the item's shingles that the document has.
"""

from __future__ import annotations

from math import ceil, comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.words import bind, plain_words, window_hashes

SHINGLE_WORDS = 5
CONTAINED = 0.8
UNSPACED = r"([\u0E00-\x{3FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]])"
"""Characters of the scripts that do not part words by spaces; the range in front settles most other text at once."""
SKETCH = 16
MISSED = 1e-4
"""Chance that the search passes over a document that has just ``CONTAINED`` of an item."""
SMALL_CANDIDATES = 1_000_000
"""Most candidate texts (40 bytes each) that are sent to every executor; more are joined by a shuffle."""


def hits_needed(size: int) -> int:
    """How many of its sketched hashes a document needs for an item of up to ``size`` shingles."""
    drawn, present = min(size, SKETCH), ceil(CONTAINED * size)
    chance, hits = 0.0, 0
    while hits < drawn:
        chance += comb(present, hits) * comb(size - present, drawn - hits) / comb(size, drawn)
        if chance > MISSED:
            break
        hits += 1
    return max(1, hits)


def _needed(n: Column) -> Column:
    """``hits_needed`` by size class: each size up to the sketch, then each power of two."""
    sizes = [*range(1, SKETCH + 1), *(SKETCH << k for k in range(1, 16))]
    classes = F.lit(hits_needed(sizes[-1]))
    for size in reversed(sizes):
        classes = F.when(n <= size, F.lit(hits_needed(size))).otherwise(classes)
    return classes


def _words(text: Column) -> Column:
    """The plain words; scripts written without spaces are cut into characters."""
    return plain_words(F.regexp_replace(text, UNSPACED, " $1 "))


def _shingles(text: Column, sizes: list[int]) -> Column:
    """A hash for each run of words of each size."""
    return bind(_words(text), lambda w: F.flatten(F.array(*(window_hashes(w, size) for size in sizes))))


def item_sketches(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item``, its distinct ``shingles`` of ``size`` words, the ``sketch`` among them and the hits ``needed``.

    An item of fewer than five words is one shingle, so that only its whole run of words matches;
    one without words is left out.
    """
    whole = lambda w: [F.when(F.size(w) == n, window_hashes(w, n)) for n in range(1, SHINGLE_WORDS)]
    parts = bind(_words(items[text_col]), lambda w: F.struct(
        F.least(F.size(w), F.lit(SHINGLE_WORDS)).alias("size"),
        F.array_sort(F.array_distinct(F.coalesce(*whole(w), window_hashes(w, SHINGLE_WORDS)))).alias("shingles"),
    ))
    sized = items.select(items[id_col].alias("item"), parts.alias("parts")).select("item", "parts.*").where(F.size("shingles") > 0)
    return sized.select("item", "size", "shingles", F.slice("shingles", 1, SKETCH).alias("sketch"), _needed(F.size("shingles")).alias("needed"))


def contaminated_texts(docs: DataFrame, items: DataFrame, scratch: str, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``digest`` (MD5 of a text), ``item`` and ``containment`` for every text that has at least 0.8 of an item.

    Equal texts count once.  ``scratch`` is a new folder all executors reach.
    """
    spark = docs.sparkSession
    item_sketches(items, item_col, item_text_col).write.parquet(f"{scratch}/items")
    sketched = spark.read.parquet(f"{scratch}/items")
    sizes = sorted(row["size"] for row in sketched.select("size").distinct().collect()) or [SHINGLE_WORDS]
    texts = docs.select(F.md5(docs[text_col]).alias("digest"), docs[text_col].alias("text")).where("text is not null")

    shingles = texts.select("digest", F.explode(_shingles(F.col("text"), sizes)).alias("hash"))
    hits = shingles.join(sketched.select("item", "needed", F.explode("sketch").alias("hash")), "hash")
    found = hits.groupBy("digest", "item", "needed").agg(F.size(F.collect_set("hash")).alias("hits")).where("hits >= needed")
    found.groupBy("digest").agg(F.collect_set("item").alias("items")).write.parquet(f"{scratch}/candidates")

    candidates = spark.read.parquet(f"{scratch}/candidates")
    if candidates.count() <= SMALL_CANDIDATES:
        candidates = F.broadcast(candidates)
    checked = texts.join(candidates, "digest").select(
        "digest", F.array_distinct(_shingles(F.col("text"), sizes)).alias("has"), F.explode("items").alias("item")
    )
    share = F.size(F.array_intersect("has", "shingles")) / F.size("shingles")
    exact = checked.join(sketched, "item").select("digest", "item", share.alias("containment")).where(F.col("containment") >= CONTAINED)
    exact.groupBy("digest", "item").agg(F.max("containment").alias("containment")).write.parquet(f"{scratch}/found")
    return spark.read.parquet(f"{scratch}/found")


def find_contaminated(docs: DataFrame, items: DataFrame, scratch: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document and item it contains: ``id_col``, ``item_id``, ``containment``."""
    found = contaminated_texts(docs, items, scratch, text_col)
    keyed = docs.select(docs[id_col].alias("id"), F.md5(docs[text_col]).alias("digest"))
    return keyed.join(found, "digest").select(F.col("id").alias(id_col), F.col("item").alias("item_id"), "containment")


def drop_contaminated(docs: DataFrame, items: DataFrame, scratch: str, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that contain no item; null texts stay."""
    found = contaminated_texts(docs, items, scratch, text_col).select(F.col("digest").alias("_digest")).distinct()
    if found.count() <= SMALL_CANDIDATES:
        found = F.broadcast(found)
    return docs.join(found, F.md5(docs[text_col]) == found["_digest"], "left_anti")
