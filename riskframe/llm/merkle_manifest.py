"""A Merkle manifest of a dataset: one root hash for all rows, and proofs for single rows.

Every group of rows (a source, say) is a tree of its own, and the roots of these trees are the
leaves of one more tree.  Three consecutive nodes of a level become one of the next.

Only every ``STORED_LEVELS``-th level is written.  To prove a row, the levels between are computed
again from the stored nodes below, subtree by subtree, and dropped once the neighbours' hashes are
taken from them.  The top of the tree is treated first, so what its nodes need is computed once and
passed on to the rows below.  No task holds more than one such subtree at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.words import bind

FAN = 3
STORED_LEVELS = 3
SUBTREE = FAN**STORED_LEVELS
_ROW_BITS = 33
"""Spark's row ids hold the task above these bits and the row in the task's order within them."""
PROOF = "array<struct<left:string,right:string>>"
"""For each level upwards the joined hashes of the neighbours before and after a node."""


def row_hash(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row: for each value its length in bytes, a colon and its text; ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _next_level(nodes: Column) -> Column:
    return F.transform(
        F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FAN).cast("int")),
        lambda run: F.sha2(F.array_join(F.slice(nodes, run * FAN + 1, F.lit(FAN)), ""), 256),
    )


def _levels(nodes: Column, body) -> Column:
    """``body`` of the subtree's levels, each computed once; those above the tree's root repeat it."""

    def climb(found: list[Column]) -> Column:
        if len(found) > STORED_LEVELS:
            return body(found)
        above = F.when(F.col("climb") >= len(found), _next_level(found[-1])).otherwise(found[-1])
        return bind(above, lambda level: climb([*found, level]))

    return bind(nodes, lambda level: climb([level]))


def _neighbours(level: Column, at: Column) -> Column:
    first = at - at % FAN
    return F.struct(
        F.array_join(F.slice(level, first + 1, at - first), "").alias("left"),
        F.array_join(F.slice(level, at + 2, first + FAN - 1 - at), "").alias("right"),
    )


def _in_order(nodes: DataFrame, order: Sequence[str], path: str) -> DataFrame:
    """The nodes with ``at``, their place in their ``tree`` from 0, in the given order.

    The rows are sorted over all tasks by tree and order, so a tree may span many of them; each
    task's share of a tree then starts where the shares before it end.
    """
    by = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    nodes.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = nodes.sparkSession.read.parquet(path).withColumn("part", F.shiftright("row", _ROW_BITS))
    shares = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("part")) - F.col("n")
    starts = shares.select(F.col("tree").alias("t"), F.col("part").alias("p"), (before - F.col("first")).alias("shift"))
    return rows.join(starts, rows["tree"].eqNullSafe(starts["t"]) & (rows["part"] == starts["p"])).select(
        *nodes.columns, (F.col("row") + F.col("shift")).alias("at")
    )


def _subtrees(nodes: DataFrame, heights: DataFrame, level: int, *more: str) -> DataFrame:
    """One row per stored subtree: its ``nodes`` in order, and how many levels it can ``climb``."""
    kept = F.struct("at", "hash", *more)
    grouped = nodes.groupBy("tree", F.floor(F.col("at") / SUBTREE).alias("above")).agg(F.sort_array(F.collect_list(kept)).alias("nodes"))
    return grouped.join(heights, grouped["tree"].eqNullSafe(heights["t"])).select(
        "tree", "above", "nodes", F.least(F.lit(STORED_LEVELS), F.col("height") - level).alias("climb")
    )


def _build(leaves: DataFrame, path: str) -> DataFrame:
    """Write the stored levels of all trees under ``path``; returns each ``tree`` with its root ``hash``."""
    spark = leaves.sparkSession
    leaves.write.parquet(f"{path}/level-0")
    powers = F.array(*(F.lit(FAN**k) for k in range(40)))
    sizes = spark.read.parquet(f"{path}/level-0").groupBy(F.col("tree").alias("t")).agg(F.count("*").alias("n"))
    sizes.select("t", F.size(F.filter(powers, lambda p: p < F.col("n"))).alias("height")).write.parquet(f"{path}/heights")
    heights = spark.read.parquet(f"{path}/heights")
    height = heights.agg(F.max("height")).first()[0] or 0
    for level in range(0, height, STORED_LEVELS):
        found = _subtrees(spark.read.parquet(f"{path}/level-{level}"), heights.where(F.col("height") > level), level)
        top = _levels(F.transform("nodes", lambda n: n["hash"]), lambda levels: levels[-1][0])
        found.select("tree", F.col("above").alias("at"), top.alias("hash")).write.parquet(f"{path}/level-{level + STORED_LEVELS}")
    tops = []
    for level in range(0, height + STORED_LEVELS, STORED_LEVELS):
        ended = heights.where(F.ceil(F.col("height") / STORED_LEVELS) * STORED_LEVELS == level)
        nodes = spark.read.parquet(f"{path}/level-{level}")
        tops.append(nodes.join(ended, nodes["tree"].eqNullSafe(ended["t"])).select("tree", "hash"))
    return reduce(DataFrame.unionByName, tops)


def _prove(leaves: DataFrame, path: str, above: DataFrame, *more: str) -> DataFrame:
    """The leaves with their ``proof``, and ``subroot`` from ``above``, which has a row for each tree's root."""
    spark = leaves.sparkSession
    heights = spark.read.parquet(f"{path}/heights")
    stored = F.greatest(F.lit(1), F.ceil(F.col("height") / STORED_LEVELS)) * STORED_LEVELS
    tops = above.join(heights, above["tree"].eqNullSafe(heights["t"])).select("tree", F.lit(0).cast("long").alias("at"), "proof", "subroot", stored.alias("level"))
    height = heights.agg(F.max("height")).first()[0] or 0
    upper = None
    for level in reversed(range(0, max(1, height), STORED_LEVELS)):
        here = tops.where(F.col("level") == level + STORED_LEVELS).drop("level")
        upper = here if upper is None else upper.select("tree", "at", "proof", "subroot").unionByName(here)
        upper = upper.select(F.col("tree").alias("u"), "at", F.col("proof").alias("further"), "subroot")
        kept = more if level == 0 else ()
        nodes = leaves if level == 0 else spark.read.parquet(f"{path}/level-{level}")
        found = _subtrees(nodes, heights.where((F.col("height") > level) | F.lit(level == 0)), level, *kept)

        def proofs(levels: list[Column]) -> Column:
            def one(node: Column, at: Column) -> Column:
                near = F.array(*(_neighbours(levels[k], F.floor(at / FAN**k).cast("int")) for k in range(STORED_LEVELS)))
                own = F.slice(near, F.lit(1), F.col("climb"))
                return F.struct(*(node[c].alias(c) for c in ("at", "hash", *kept)), F.concat(own, F.col("further")).alias("proof"))

            return F.transform("nodes", one)

        joined = found.join(upper, found["tree"].eqNullSafe(upper["u"]) & (found["above"] == upper["at"]))
        each = F.inline(_levels(F.transform("nodes", lambda n: n["hash"]), proofs))
        upper = joined.select("tree", "subroot", each)
    return upper


def write_manifest(docs: DataFrame, path: str, group_col: str, key_col: str, columns: Sequence[str]) -> str:
    """Write the manifest of a table to ``path``, a new folder; returns the root hash.

    Leaves stand by key within a group, and groups by name, null first.  Rows that share a key
    stand by their hashes; equal rows are leaves of their own.  An empty table's root is the hash
    of nothing.  Columns that aren't listed take no part.
    """
    spark = docs.sparkSession
    docs.select(docs[group_col].alias("tree"), docs[key_col].alias("key"), row_hash([docs[c] for c in columns]).alias("hash")).write.parquet(f"{path}/hashed")
    roots = _build(_in_order(spark.read.parquet(f"{path}/hashed"), ["key", "hash"], f"{path}/sorted"), f"{path}/rows")
    roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "hash").write.parquet(f"{path}/roots")
    top = _build(_in_order(spark.read.parquet(f"{path}/roots"), ["group"], f"{path}/sorted-roots"), f"{path}/groups")
    top.write.parquet(f"{path}/root")
    return read_root(spark, path)


def read_root(spark: SparkSession, path: str) -> str:
    row = spark.read.parquet(f"{path}/root").first()
    return row["hash"] if row else spark.range(1).select(F.sha2(F.lit(""), 256)).first()[0]


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's hash and its proof."""
    return F.aggregate(proof, leaf, lambda node, near: F.sha2(F.concat(near["left"], node, near["right"]), 256))


def verify_rows(docs: DataFrame, path: str, group_col: str, key_col: str, columns: Sequence[str]) -> DataFrame:
    """Hold a table against a manifest: one row per leaf of the manifest.

    Returns ``group``, ``key``, ``leaf``, ``subroot`` (the group's root), ``root``, ``proof``,
    ``folded_root`` (what the row as it is now leads to) and ``verified``.  A row that is gone has
    no folded root and isn't verified.  Where several rows share a key, a leaf is verified if one
    of them still has its content.
    """
    spark = docs.sparkSession
    root = read_root(spark, path)
    now = docs.select(docs[group_col].alias("g"), docs[key_col].alias("k"), row_hash([docs[c] for c in columns]).alias("now"))
    leaves = spark.read.parquet(f"{path}/rows/level-0")
    keyed = leaves.select(F.col("tree").alias("g"), F.col("key").alias("k"), F.col("hash").alias("was"))
    # One row per key and content; of a key's rows that match no leaf, the least stands for all.
    changed = now.join(keyed, now["g"].eqNullSafe(keyed["g"]) & now["k"].eqNullSafe(keyed["k"]) & (now["now"] == keyed["was"]), "left_anti")
    changed = changed.groupBy("g", "k").agg(F.min("now").alias("other"))
    same = now.select(F.col("g").alias("sg"), F.col("k").alias("sk"), F.col("now").alias("same")).distinct()
    held = leaves.join(same, leaves["tree"].eqNullSafe(same["sg"]) & leaves["key"].eqNullSafe(same["sk"]) & (leaves["hash"] == same["same"]), "left")
    held = held.join(changed, held["tree"].eqNullSafe(changed["g"]) & held["key"].eqNullSafe(changed["k"]), "left")
    held = held.select("tree", "at", "hash", "key", F.coalesce("same", "other").alias("now"))

    whole = spark.createDataFrame([("", [], "")], f"tree string, proof {PROOF}, subroot string")
    groups = _prove(spark.read.parquet(f"{path}/groups/level-0"), f"{path}/groups", whole, "group")
    above = groups.select(F.col("group").alias("tree"), "proof", F.col("hash").alias("subroot"))
    proved = _prove(held, f"{path}/rows", above, "key", "now")
    return proved.select(
        F.col("tree").alias("group"), "key", F.col("hash").alias("leaf"), "subroot", F.lit(root).alias("root"), "proof", folded(F.col("now"), F.col("proof")).alias("folded_root")
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
