"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table cuts space into buckets: it projects a vector on a few random directions and notes in
which interval each projection lies.  Near vectors have near projections, so a query's neighbours
lie in its own bucket or just beyond its nearest borders.  For every table a query visits the
buckets in the order in which they are likely to hold neighbours, and all vectors found there are
compared by their exact distance.

A bucket's vectors and the queries that visit it are compared in blocks, so one very full bucket
is the work of many tasks, and only the nearest few of a block are passed on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import ship_package

TABLES = 4
DIRECTIONS = 6
WIDTH = 2.0
"""Length of an interval, in standard deviations of a projection."""
PROBES = 50
"""Buckets of each table that a query visits.

With these values at least nine of ten true neighbours are found even where all vectors lie about
equally far apart.  Vectors in clear groups need fewer probes or more directions.
"""
BLOCK = 500
SEED = 17

_FOUND = "query_id long, vec_id long, score double"
_NEIGHBOURS = np.array(list(product((0, -1, 1), repeat=DIRECTIONS)))


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not zero, and all its numbers finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Hashing:
    """The random directions of all tables and where their intervals start."""

    def __init__(self, dimensions: int, spread: float):
        draw = np.random.default_rng(SEED)
        self.directions = draw.normal(size=(dimensions, TABLES * DIRECTIONS)) / (WIDTH * spread)
        self.shifts = draw.uniform(size=TABLES * DIRECTIONS)

    def _places(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors @ self.directions + self.shifts).reshape(len(vectors), TABLES, DIRECTIONS)

    @staticmethod
    def _keys(cells: np.ndarray) -> np.ndarray:
        """One 64-bit number for each bucket; buckets that share one by chance are searched together."""
        key = np.zeros(cells.shape[:-1], np.uint64)
        for k in range(DIRECTIONS):
            key = (key ^ cells[..., k].astype(np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        return key.view(np.int64)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        return self._keys(np.floor(self._places(vectors)))

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector and table the buckets to visit, the likeliest first.

        A neighbour lies beyond a border the less often, the farther the border is; the sum of
        the squared distances to all borders crossed orders the buckets.
        """
        places = self._places(vectors)
        cells = np.floor(places)
        low = places - cells
        costs = np.stack([np.zeros_like(low), (1 - low) ** 2, low**2], axis=-1)  # of steps 0, 1 and -1
        total = sum(costs[:, :, k, _NEIGHBOURS[:, k]] for k in range(DIRECTIONS))
        order = np.argsort(total, axis=-1, kind="stable")[..., :PROBES]
        return self._keys(cells[:, :, None, :] + _NEIGHBOURS[order])


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return np.asarray(pa.concat_arrays([chunk.flatten() for chunk in column.chunks]), np.float64).reshape(rows, -1)


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the ``k`` nearest of the vectors with another id: query ids, ids and distances.

    A matrix product finds who can be among them; their distances are then taken exactly.
    """
    if len(np.unique(ids)) < len(ids):
        rows = np.unique(np.column_stack([ids.view(np.float64), vectors]), axis=0)
        ids, vectors = np.ascontiguousarray(rows[:, 0]).view(np.int64), rows[:, 1:]
    squares = (queries**2).sum(1)[:, None] + (vectors**2).sum(1)
    rough = np.where(query_ids[:, None] == ids, np.inf, squares - 2 * queries @ vectors.T)
    limit = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
    at_query, at = np.nonzero(np.isfinite(rough) & (rough <= limit[:, None] + 1e-9 * squares))
    exact = np.sqrt(((queries[at_query] - vectors[at]) ** 2).sum(1))
    order = np.lexsort((ids[at], exact, at_query))
    at_query, at, exact = at_query[order], at[order], exact[order]
    rank = np.arange(len(order)) - np.searchsorted(at_query, at_query)
    near = rank < k
    return query_ids[at_query[near]], ids[at[near]], exact[near]


def _compare(stored: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The nearest ``k`` of each block for the queries that visit its bucket.

    ``stored`` and ``asked`` have ``bucket``, ``id`` and ``vector``.
    """
    sizes = stored.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    visits = asked.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("query_blocks"))
    met = sizes.join(visits, "bucket")
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    there = stored.join(met, "bucket").select("bucket", dealt("blocks").alias("block"), spread("query_blocks").alias("query_block"), "id", "vector")
    here = asked.join(met, "bucket").select("bucket", spread("blocks").alias("block"), dealt("query_blocks").alias("query_block"), F.col("id").alias("id"), F.col("vector").alias("vector"))

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(vectors) and len(queries):
            found = nearest_in_block(
                _matrix(queries["vector"], len(queries)), queries["id"].to_numpy(), _matrix(vectors["vector"], len(vectors)), vectors["id"].to_numpy(), k
            )
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    keys = ("bucket", "block", "query_block")
    return there.groupBy(*keys).cogroup(here.groupBy(*keys)).applyInArrow(search, _FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of each query; a vector found in several tables counts once."""
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)


def _by_bucket(rows: DataFrame, per_table: int) -> DataFrame:
    """A row for each of a row's ``buckets``, which list ``per_table`` of each table."""
    each = rows.select("id", "vector", F.posexplode("buckets").alias("at", "key"))
    return each.select(F.xxhash64(F.floor(F.col("at") / per_table).cast("int"), "key").alias("bucket"), "id", "vector")


def nearest_neighbours(vectors: DataFrame, queries: Column, scratch: str, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance.

    ``queries`` is a condition on the rows to search for; all rows but those with the query's own
    id are candidates.  Equal distances are ordered by id.  A query that finds fewer than ``k`` in
    its buckets is compared with all vectors.  Vectors that are null, zero, not finite or not of
    the commonest length take no part, nor do rows without an id; of rows equal in id and vector
    one counts.  ``scratch`` is a new folder all executors reach.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(
        vectors[id_col].cast("long").alias("id"), vectors[vector_col].cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")
    ).where(F.col("id").isNotNull() & usable(F.col("vector")))
    dimensions = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    if dimensions is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == dimensions)
    variance = rows.agg(Summarizer.variance(array_to_vector("vector"))).first()[0]
    hashing = Hashing(dimensions, float(np.sqrt(variance.toArray().sum())) or 1.0)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(buckets=list(hashing.buckets(np.stack(batch["vector"].to_numpy()))))

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(buckets=list(hashing.probes(np.stack(batch["vector"].to_numpy())).reshape(len(batch), -1)))

    with_buckets = "id long, vector array<double>, buckets array<long>"
    stored = _by_bucket(rows.select("id", "vector").mapInPandas(placed, with_buckets), 1)
    asked = rows.where("asks").select("id", "vector")
    _best(_compare(stored, _by_bucket(asked.mapInPandas(visits, with_buckets), PROBES), k), k).write.parquet(f"{scratch}/found")
    found = spark.read.parquet(f"{scratch}/found")

    enough = found.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("n")).where(F.col("n") == k)
    lacking = asked.join(enough, "id", "left_anti")
    if not lacking.isEmpty():
        everywhere = F.lit(0).cast("long").alias("bucket")
        rest = _best(_compare(rows.select(everywhere, "id", "vector"), lacking.select(everywhere, "id", "vector"), k), k)
        found = found.join(lacking, found["query_id"] == lacking["id"], "left_anti").unionByName(rest)
    return found.select("query_id", "rank", "vec_id", "score")
