"""Near-duplicate documents by BagMinHash signatures.

Texts are compared as bags of five-word shingles, so a line repeated a hundred times weighs a
hundred times.  In scripts written without spaces every character is a word.  Every shingle owns random points in time, a Poisson process for each level of
its count; a register keeps the earliest point that falls on it.  Two texts agree in a register
with a probability equal to their weighted Jaccard similarity.  Texts that agree in a band of
registers are compared exactly, and linked texts form a class.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components
from riskframe.session import ship_package

SHINGLE_WORDS = 5
SIMILAR = 0.8
BANDS, ROWS = 24, 5
"""Two texts at the limit of similarity share a band with a chance of 99.99 %."""
BLOCK = 250
BLOCK_CHARS = 16_000_000
"""About so many texts or characters of a bucket are compared with as many others at a time."""
SMALL_LIST = 1_000_000
"""Most texts (about 100 bytes each) listed to every executor; longer lists are joined by a shuffle."""
KNOWN_WORDS = 100_000
"""Words whose hashes a worker keeps from task to task: the frequent ones soon come back after it forgets them all."""
LONG_WORD = 40
"""Longer words are hashed anew each time, so that the known ones take little memory."""
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
"""Characters of Thai, Lao, Burmese, Khmer, Japanese and Chinese."""

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatters 64-bit integers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= LONG_WORD:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = value
        return value


_known = _WordHashes()


def shingle_bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct shingles as sorted hashes, and how often each occurs.

    A text of fewer than five words is one shingle; one without words has none.
    """
    text = (text or "").lower()
    words = (text if text.isascii() else UNSPACED.sub(r" \g<0> ", text)).split()
    hashes = np.fromiter(map(_known.__getitem__, words), np.uint64, len(words))
    if not len(hashes):
        return hashes, np.zeros(0, np.int64)
    size = min(SHINGLE_WORDS, len(hashes))
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        total = _mix(total + hashes[k : k + len(total)] + _STEP)
    return np.unique(total, return_counts=True)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags: common occurrences over all occurrences."""
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = int(np.minimum(a[1][at_a], b[1][at_b]).sum())
    return common / max(1, int(a[1].sum() + b[1].sum()) - common)


def signature(shingles: np.ndarray, counts: np.ndarray, registers: int = BANDS * ROWS) -> np.ndarray:
    """For each register the identity of the earliest point on it.

    A count is cut into levels 0-1, 1-2, 2-4, 4-8 and so on.  A level's process has as many points
    per time as the level is high, each at a random height; those above the count are left out.
    A larger count so keeps the points of a smaller one.
    """
    levels = []
    top = int(counts.max())
    low, high = 0, 1
    while low < top:
        inside = counts > low
        levels.append((_mix(shingles[inside] + np.uint64(high * int(_STEP) % 2**64)), counts[inside], low, high - low))
        low, high = high, high * 2
    until = registers * (np.log(registers) + 3) / counts.sum()
    while True:
        ids, times = [], []
        for keys, weights, low, rate in levels:
            n = int(until * rate + 4 * np.sqrt(until * rate) + 4)
            first = 0
            start = np.zeros(len(keys))
            while len(keys):
                points = _mix(keys[:, None] + np.arange(first, first + n, dtype=np.uint64) * _STEP)
                wait = -np.log1p(-((points >> np.uint64(11)) * 2.0**-53)) / rate
                time = start[:, None] + np.cumsum(wait, axis=1)
                height = low + (_mix(points + _STEP) >> np.uint64(11)) * 2.0**-53 * rate
                near = (time <= until) & (height < weights[:, None])
                ids.append(points[near])
                times.append(time[near])
                more = time[:, -1] <= until
                keys, weights, start, first = keys[more], weights[more], time[more, -1], first + n
        ids, times = np.concatenate(ids), np.concatenate(times)
        found = np.zeros(registers, np.uint64)
        on = (_mix(ids ^ _STEP) % np.uint64(registers)).astype(np.int64)
        latest_first = np.argsort(-times, kind="stable")
        found[on[latest_first]] = ids[latest_first]
        if len(np.unique(on)) == registers:
            return found
        until *= 2


def bands(text: str | None) -> list[int] | None:
    """A hash of each band of the signature; null for a text without words."""
    shingles, counts = shingle_bag(text)
    if not len(shingles):
        return None
    rows = signature(shingles, counts).reshape(BANDS, ROWS)
    total = np.zeros(BANDS, np.uint64)
    for k in range(ROWS):
        total = _mix(total + rows[:, k] + _STEP)
    return total.view(np.int64).tolist()


def _listed(keys: DataFrame) -> DataFrame:
    """The keys, marked for sending to every executor if they are few."""
    return F.broadcast(keys) if keys.count() <= SMALL_LIST else keys


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs of digests whose texts are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct()
    needed = texts.join(_listed(wanted), "digest").dropDuplicates(["digest"])

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, bag = None, None
        for batch in batches:
            keep = []
            for a, b, text_a, text_b in zip(batch["a"], batch["b"], batch["text_a"], batch["text_b"], strict=True):
                if b != last:
                    last, bag = b, shingle_bag(text_b)
                keep.append(similarity(shingle_bag(text_a), bag) >= SIMILAR)
            yield batch.loc[keep, ["a", "b"]]

    with_a = pairs.join(needed.select(F.col("digest").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(needed.select(F.col("digest").alias("b"), F.col("text").alias("text_b")), "b")
    return with_b.select("a", "b", "text_a", "text_b").mapInPandas(verify, "a string, b string")


def _blocks(buckets: DataFrame) -> DataFrame:
    """Deal out the texts of every bucket in which several classes meet (``bucket``, ``label``, ``digest``, ``chars``).

    Of two texts of different classes one is always outside the bucket's largest class.  Those
    texts, the guests, are dealt to blocks, and so are all texts; each block of guests meets each
    block of texts once.  ``home`` and ``guest`` are a text's own blocks, ``row`` and ``column``
    the blocks that meet.
    """
    most = lambda n, chars: F.greatest(F.ceil(n / BLOCK), F.ceil(chars / BLOCK_CHARS)).cast("int")
    sizes = buckets.groupBy("bucket", "label").agg(F.count("*").alias("n"), F.sum("chars").alias("chars"))
    met = sizes.groupBy("bucket").agg(
        F.count("*").alias("classes"), F.sum("n").alias("n"), F.sum("chars").alias("c"), F.max(F.struct("n", "label", "chars")).alias("largest")
    ).where("classes > 1")
    met = met.select(
        "bucket", F.col("largest.label").alias("largest"), most(F.col("n"), F.col("c")).alias("rows"),
        most(F.col("n") - F.col("largest.n"), F.col("c") - F.col("largest.chars")).alias("columns"),
    )
    dealt = lambda n: F.pmod(F.xxhash64("digest"), n).cast("int")
    own = buckets.join(met, "bucket").select(
        "bucket", "label", "digest", "rows", "columns", dealt(F.col("rows")).alias("home"),
        F.when(F.col("label") != F.col("largest"), dealt(F.col("columns"))).alias("guest"),
    )
    place = lambda row, column: F.struct(row.alias("row"), column.alias("column"))
    as_text = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda k: place(F.col("home"), k))
    as_guest = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda k: place(k, F.col("guest")))
    places = F.when(F.col("guest").isNull(), as_text).otherwise(F.array_union(as_text, as_guest))
    return own.select("bucket", F.inline(places), "label", "digest", "home", F.coalesce("guest", F.lit(-1)).alias("guest"))


class _Compared:
    """The bags of a block's texts side by side, to hold one of them against all at once."""

    def __init__(self, texts: list[str]):
        bags = [shingle_bag(text) for text in texts]
        sizes = np.array([len(shingles) for shingles, _ in bags])
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        known, self.shingles = np.unique(np.concatenate([shingles for shingles, _ in bags]), return_inverse=True)
        self.counts = np.concatenate([counts for _, counts in bags])
        self.totals = np.add.reduceat(self.counts, self.starts)
        self.own = np.zeros(len(known), np.int64)

    def similar(self, k: int) -> np.ndarray:
        """Which texts are similar enough to the ``k``-th."""
        mine = slice(self.starts[k], self.ends[k])
        self.own[self.shingles[mine]] = self.counts[mine]
        common = np.add.reduceat(np.minimum(self.own[self.shingles], self.counts), self.starts)
        self.own[self.shingles[mine]] = 0
        return common >= SIMILAR * (self.totals + self.totals[k] - common)


def _joining_links(block: list) -> Iterator[tuple[str, str]]:
    """Links between similar texts of a block, as many as are needed to join their classes.

    Two texts are compared in the first band they share, so one bucket does it for all.
    """
    parent = {row.label: row.label for row in block}

    def root(label: str) -> str:
        while parent[label] != label:
            parent[label] = label = parent[parent[label]]
        return label

    digests, bands = np.array([row.digest for row in block]), np.stack([row.bands for row in block])
    at_home = np.array([row.home == row.row for row in block])
    is_guest = np.array([row.guest >= 0 for row in block])
    band = block[0].band
    compared = None
    for k, row in enumerate(block):
        if row.guest != row.column:
            continue
        there = at_home & ~(is_guest & (digests >= row.digest)) & ~(bands[:, :band] == bands[k, :band]).any(axis=1)
        there[there] = [root(block[other].label) != root(row.label) for other in np.flatnonzero(there)]
        if there.any():
            compared = compared or _Compared([row.text for row in block])
            for other in np.flatnonzero(there & compared.similar(k)):
                if root(block[other].label) != root(row.label):
                    parent[root(block[other].label)] = root(row.label)
                    yield row.digest, block[other].digest


def _links_in_blocks(blocks: DataFrame) -> DataFrame:
    """The joining links of all blocks; each is gathered in one task, one after the other."""
    key = ["bucket", "row", "column"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for _, block in groupby(rows, lambda row: (row.bucket, row.row, row.column)):
            links = list(_joining_links(list(block)))
            if links:
                yield pd.DataFrame(links, columns=["a", "b"])

    return blocks.repartition(*key).sortWithinPartitions(*key).mapInPandas(compare, "a string, b string")


def text_classes(docs: DataFrame, scratch: str, text_col: str = "text") -> DataFrame:
    """``digest`` (MD5 of a text) and ``label``, alike for texts linked by similarity; texts without a link are left out.

    Equal texts are one text.  The first round compares every text with two of each of its
    buckets, which joins large groups without listing their pairs.  The second compares all texts
    of the classes that still meet in a bucket, so every two texts that share a band are compared
    or already in one class.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.md5(docs[text_col]).alias("digest"), docs[text_col].alias("text")).where("text is not null")

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"digest": batch["digest"], "chars": batch["text"].str.len(), "bands": [bands(text) for text in batch["text"]]})

    signed = texts.mapInPandas(sign, "digest string, chars long, bands array<long>").where("bands is not null")
    signed.groupBy("digest").agg(F.first("chars").alias("chars"), F.first("bands").alias("bands")).write.parquet(f"{scratch}/signed")
    signed = spark.read.parquet(f"{scratch}/signed")
    buckets = signed.select("digest", "chars", F.posexplode("bands").alias("band", "value")).select(
        "digest", "chars", F.struct("band", "value").alias("bucket")
    )

    met = buckets.groupBy("bucket").agg(F.min("digest").alias("least"), F.max("digest").alias("greatest")).where("least != greatest")
    buckets.join(met, "bucket").write.parquet(f"{scratch}/shared")
    shared = spark.read.parquet(f"{scratch}/shared")
    first = shared.select("digest", F.explode(F.array("least", "greatest")).alias("b")).where("digest != b")
    first.select(F.greatest("digest", "b").alias("a"), F.least("digest", "b").alias("b")).distinct().write.parquet(f"{scratch}/pairs-1")
    _similar(spark.read.parquet(f"{scratch}/pairs-1"), texts).write.parquet(f"{scratch}/links-1")
    links = spark.read.parquet(f"{scratch}/links-1")
    labels = connected_components(links, f"{scratch}/components-1").withColumnRenamed("node", "digest")

    labelled = shared.join(labels, "digest", "left").withColumn("label", F.coalesce("label", "digest"))
    _blocks(labelled).write.parquet(f"{scratch}/blocks")
    blocks = spark.read.parquet(f"{scratch}/blocks")
    if blocks.isEmpty():
        return labels
    needed = texts.join(_listed(blocks.select("digest").distinct()), "digest").dropDuplicates(["digest"]).join(signed.select("digest", "bands"), "digest")
    _links_in_blocks(blocks.join(needed, "digest").select("*", "bucket.band")).write.parquet(f"{scratch}/links-2")
    further = spark.read.parquet(f"{scratch}/links-2")
    if further.isEmpty():
        return labels
    return connected_components(links.unionByName(further), f"{scratch}/components-2").withColumnRenamed("node", "digest")


def document_classes(docs: DataFrame, scratch: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``class_id`` (the least key of its class), ``class_size``.

    Exact and near copies share a class.  Null texts and texts without words are copies of
    nothing; a document without a key in a class of its own has no class id.
    """
    labels = text_classes(docs, f"{scratch}/texts", text_col)
    keyed = docs.select(docs[id_col].alias("id"), F.md5(F.when(docs[text_col].rlike(r"\S"), docs[text_col])).alias("digest"))
    keyed.join(labels, "digest", "left").select(
        "id", F.coalesce("label", "digest", F.concat(F.lit("alone "), F.col("id").cast("string"))).alias("label")
    ).write.parquet(f"{scratch}/documents")
    keyed = docs.sparkSession.read.parquet(f"{scratch}/documents")
    classes = keyed.groupBy("label").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size"))
    return keyed.join(classes, "label", "left").select(F.col("id").alias(id_col), "class_id", F.coalesce("class_size", F.lit(1)).alias("class_size"))


def drop_near_duplicates(docs: DataFrame, scratch: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, but one of each class: that with the least key.

    Null texts and texts without words all stay.
    """
    spark = docs.sparkSession
    labels = text_classes(docs, f"{scratch}/texts", text_col)
    digest = F.md5(F.when(docs[text_col].rlike(r"\S"), docs[text_col]))
    keyed = docs.select(docs[id_col].alias("_id"), digest.alias("_digest")).where("_digest is not null")
    row = F.struct(F.col("_id").isNull().alias("no_id"), "_id", "_digest")
    keyed.join(labels.withColumnRenamed("digest", "_digest"), "_digest", "left").groupBy(F.coalesce("label", "_digest").alias("label")).agg(
        F.min(row).alias("row")
    ).select("row._id", "row._digest").write.parquet(f"{scratch}/kept")
    kept = spark.read.parquet(f"{scratch}/kept")
    keyed.groupBy("_id", "_digest").agg(F.count("*").alias("_n")).join(
        kept.withColumn("_kept", F.lit(True)), keyed["_id"].eqNullSafe(kept["_id"]) & (keyed["_digest"] == kept["_digest"]), "left"
    ).where("_kept is null or _n > 1").select(keyed["_id"], keyed["_digest"], F.coalesce("_kept", F.lit(False)).alias("_repeated")).write.parquet(f"{scratch}/marked")
    marked = spark.read.parquet(f"{scratch}/marked")
    same = docs[id_col].eqNullSafe(marked["_id"]) & (digest == marked["_digest"])
    rest = docs.join(_listed(marked), same, "left_anti")
    repeated = docs.join(_listed(marked.where("_repeated")), same).dropDuplicates(["_digest"]).select(*(docs[c] for c in docs.columns))
    return rest.unionByName(repeated)
