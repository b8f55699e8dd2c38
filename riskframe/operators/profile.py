"""Exploratory profile of a ledger: the tables behind the usual EDA charts.

Every profile of several columns is computed in one aggregation pass over the data;
when a profile needs fitted bounds (histogram range, fences, KDE grid) a first pass
returns one small row of statistics.  Kernel density sums run per partition in NumPy
over (value, weight) pairs that Spark has already deduplicated or binned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.stats import approx_quantiles, exact_quantile_values, skewness_g1
from riskframe.session import ship_package

NUMERIC = ("amount", "value", "fraud_result")
CATEGORICAL = ("product_category", "channel_id", "pricing_strategy", "country_code", "provider_id")


def _role(dtype: T.DataType) -> str:
    if isinstance(dtype, T.NumericType):
        return "numeric"
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return "categorical"
    return "other"


def _long(agg: DataFrame, structs: list) -> DataFrame:
    return agg.select(F.explode(F.array(*structs)).alias("m")).select("m.*")


def column_overview(df: DataFrame) -> DataFrame:
    """Type, role (numeric / categorical / other) and non-null count of every column."""
    fields = df.schema.fields
    agg = df.agg(*[F.count(F.col(f.name)).alias(f"__c{i}") for i, f in enumerate(fields)])
    return _long(
        agg,
        [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i).cast("int").alias("position"),
                F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                F.lit(_role(f.dataType)).alias("role"),
                F.col(f"__c{i}").cast("bigint").alias("non_null_count"),
            )
            for i, f in enumerate(fields)
        ],
    )


def numeric_summary(df: DataFrame, columns: Sequence[str] = NUMERIC, approx: bool = False,
                    accuracy: int = 10_000, quartiles: dict | None = None) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column (exact or approximate quartiles).

    ``quartiles`` ({column: [q25, q50, q75]}, as from ``exact_quantile_values``) skips the
    quantile passes when a caller already has them.
    """
    exact = None if approx else quartiles or exact_quantile_values(df, columns, [0.25, 0.5, 0.75])
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        if approx:
            q = approx_quantiles(c, [0.25, 0.5, 0.75], accuracy)
        else:
            q = F.array(*[F.lit(v).cast("double") for v in exact[c]])
        aggs += [
            F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"), q.alias(f"q{i}"),
        ]
    return _long(
        df.agg(*aggs),
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("count"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("std"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"q{i}")[0].alias("q25"),
                F.col(f"q{i}")[1].alias("q50"),
                F.col(f"q{i}")[2].alias("q75"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, c in enumerate(columns)
        ],
    )


def skewness(df: DataFrame, columns: Sequence[str] = NUMERIC) -> DataFrame:
    """Uncorrected g1 and bias-corrected G1 = g1 * sqrt(n(n-1)) / (n-2) per column."""
    agg = df.agg(*[x for i, c in enumerate(columns) for x in (F.count(c).alias(f"n{i}"), skewness_g1(c).alias(f"g{i}"))])
    out = []
    for i, c in enumerate(columns):
        n = F.col(f"n{i}").cast("double")
        g = F.col(f"g{i}")
        corrected = F.when(n >= 3, g * F.sqrt(n * (n - 1)) / (n - 2))
        out.append(F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("n"),
                            g.alias("g1"), corrected.alias("g1_corrected")))
    return _long(agg, out)


def column_stats(df: DataFrame, columns: Sequence[str] = NUMERIC) -> dict:
    """{column: (non-null count, sample std, min, max)} in one pass; the fitting pass of
    histograms and densities, shared when a report draws both."""
    row = df.agg(
        *[x for i, c in enumerate(columns) for x in (
            F.count(c).alias(f"n{i}"), F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}"),
            F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"))]
    ).first()
    return {c: (row[f"n{i}"], row[f"s{i}"], row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)}


def histogram(df: DataFrame, columns: Sequence[str] = NUMERIC, bins: int = 30, stats: dict | None = None) -> DataFrame:
    """Equal-width bin counts over [min, max] per column (last bin closed), empty bins included.

    After one pass for the ranges (or ``stats`` from ``column_stats``), all bins of all
    columns are counted in a single aggregation (``bins x columns`` conditional counts), so
    there is no shuffle or join.
    """
    stats = stats or column_stats(df, columns)
    ranges = {c: (stats[c][2], stats[c][3]) for c in columns}
    aggs, meta = [], []
    for i, c in enumerate(columns):
        lo, hi = ranges[c]
        if lo is None:
            continue
        lo, hi = float(lo), float(hi)
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        w = (hi - lo) / bins
        x = F.col(c).cast("double")
        b0 = F.floor((x - F.lit(lo)) / F.lit(w))
        b = (F.when(x < F.lit(lo) + b0 * F.lit(w), b0 - 1)
             .when(x >= F.lit(lo) + (b0 + 1) * F.lit(w), b0 + 1).otherwise(b0))
        b = F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1))
        aggs.append(F.array(*[F.count_if(x.isNotNull() & (b == k)) for k in range(bins)]).alias(f"h{i}"))
        meta.append((i, c, lo, w))
    if not aggs:
        return df.sparkSession.createDataFrame(
            [], "column_name string, bin int, bin_lower double, bin_upper double, count bigint")
    agg = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(k).cast("int").alias("bin"),
            F.lit(lo + k * w).alias("bin_lower"),
            F.lit(lo + (k + 1) * w).alias("bin_upper"),
            F.col(f"h{i}")[k].cast("bigint").alias("count"),
        )
        for i, c, lo, w in meta
        for k in range(bins)
    ]
    return _long(agg, structs)


_DENSITY_SCHEMA = "col int, point int, s double"


def _kde_partials(grids: dict[int, tuple[np.ndarray, float]], cutoff: float = 40.0):
    """Per-partition Gaussian kernel sums at each grid point, for (col, value, weight) rows."""
    inv_sqrt_2pi = 1.0 / math.sqrt(2.0 * math.pi)

    def kernel_sums(batches):
        acc = {k: np.zeros(len(g)) for k, (g, _) in grids.items()}
        for pdf in batches:
            for k, part in pdf.groupby("col"):
                grid, h = grids[int(k)]
                vals = part["v"].to_numpy(dtype=float)
                wts = part["w"].to_numpy(dtype=float)
                for start in range(0, len(vals), 2048):
                    z = (grid[None, :] - vals[start:start + 2048, None]) / h
                    z = np.where(np.abs(z) > cutoff, np.inf, z)
                    acc[int(k)] += (wts[start:start + 2048, None] * np.exp(-0.5 * z * z)).sum(axis=0) * inv_sqrt_2pi
        for k, sums in acc.items():
            if sums.any():
                yield pd.DataFrame({"col": k, "point": np.arange(len(sums), dtype="int32"), "s": sums})

    return kernel_sums


def _density(df: DataFrame, columns: Sequence[str], points: int, binned: bool, bins_per_bandwidth: int,
             stats: dict | None = None) -> DataFrame:
    stats = stats or column_stats(df, columns)
    grids, meta, parts = {}, [], []
    for i, c in enumerate(columns):
        n, s, lo, hi = stats[c]
        if n is None or n < 2 or s is None or not s > 0:
            continue
        lo, hi = float(lo), float(hi)
        pad = (hi - lo) / 2.0
        grid = np.linspace(lo - pad, hi + pad, points)
        h = float(s) * float(n) ** (-0.2)
        grids[i] = (grid, h)
        meta.append((i, c, n, h))
        x = F.col(c).cast("double")
        if binned:
            # Linear binning: each value splits its weight between the two nearest bin centres.
            delta = h / bins_per_bandwidth
            pos = (x - F.lit(lo)) / F.lit(delta)
            left = F.floor(pos)
            frac = pos - left
            pairs = F.array(
                F.struct(left.alias("b"), (F.lit(1.0) - frac).alias("w")),
                F.struct((left + 1).alias("b"), frac.alias("w")),
            )
            part = (
                df.where(x.isNotNull())
                .select(F.explode(pairs).alias("p"))
                .groupBy(F.col("p.b").alias("b"))
                .agg(F.sum("p.w").alias("w"))
                .select(F.lit(i).alias("col"), (F.lit(lo) + F.col("b") * F.lit(delta)).alias("v"), "w")
            )
        else:
            part = (
                df.where(x.isNotNull())
                .groupBy(x.alias("v"))
                .agg(F.count(F.lit(1)).cast("double").alias("w"))
                .select(F.lit(i).alias("col"), "v", "w")
            )
        parts.append(part)
    if not parts:
        return df.sparkSession.createDataFrame([], "column_name string, point int, x double, density double")
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    ship_package(df.sparkSession)
    sums = values.mapInPandas(_kde_partials(grids), _DENSITY_SCHEMA).groupBy("col", "point").agg(F.sum("s").alias("s"))
    spark = df.sparkSession
    grid_rows = [
        (i, c, p, float(grids[i][0][p]), 1.0 / (float(n) * h))
        for i, c, n, h in meta
        for p in range(points)
    ]
    grid_df = spark.createDataFrame(grid_rows, "col int, column_name string, point int, x double, scale double")
    return (
        grid_df.join(sums, ["col", "point"], "left")
        .select("column_name", "point", "x", (F.coalesce("s", F.lit(0.0)) * F.col("scale")).alias("density"))
    )


def density(df: DataFrame, columns: Sequence[str] = NUMERIC, points: int = 1000, stats: dict | None = None) -> DataFrame:
    """Exact Gaussian KDE (bandwidth s * n^-1/5) on a grid spanning the range padded by half each side.

    Values are first collapsed to (distinct value, count); each partition then adds its
    kernels at every grid point, and one small aggregation sums the partitions.
    """
    return _density(df, columns, points, binned=False, bins_per_bandwidth=0, stats=stats)


def density_binned(df: DataFrame, columns: Sequence[str] = NUMERIC, points: int = 1000,
                   bins_per_bandwidth: int = 20) -> DataFrame:
    """Approximate KDE for very large inputs: values are linearly binned at h/20 spacing first.

    Work after binning is bounded by the number of non-empty bins, not by rows or
    distinct values; the error stays far below 1% of the peak density.
    """
    return _density(df, columns, points, binned=True, bins_per_bandwidth=bins_per_bandwidth)


def top_categories(df: DataFrame, columns: Sequence[str] = CATEGORICAL, top: int = 20) -> DataFrame:
    """The most frequent non-null levels per column, by count descending then value ascending."""
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in columns])).alias("m")
    ).select("m.*")
    counts = stacked.where(F.col("level").isNotNull()).groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("count"))
    # row_number with a literal bound lets Spark keep each partition's top rows before the
    # shuffle by column (a partial window group limit), so no task sorts all levels of a column.
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("level")))
    return (
        counts.select("column_name", rank.cast("int").alias("rank"), "level", F.col("count").cast("bigint").alias("count"))
        .where(F.col("rank") <= top)
    )


def box_stats(df: DataFrame, columns: Sequence[str] = NUMERIC, k: float = 1.5, quartiles: dict | None = None) -> DataFrame:
    """Quartiles, whiskers (most extreme values inside the fences) and points beyond, per column.

    ``quartiles`` as for ``numeric_summary``.
    """
    q = quartiles or exact_quantile_values(df, columns, [0.25, 0.5, 0.75])
    aggs, structs = [], []
    for i, c in enumerate(columns):
        quart = q[c]
        x = F.col(c).cast("double")
        if quart is None or quart[0] is None:
            q1 = med = q3 = None
            aggs += [F.lit(None).cast("double").alias(f"lw{i}"), F.lit(None).cast("double").alias(f"uw{i}"),
                     F.lit(0).cast("bigint").alias(f"nb{i}")]
        else:
            q1, med, q3 = (float(v) for v in quart)
            lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
            aggs += [
                F.min(F.when(x >= F.lit(lo), x)).alias(f"lw{i}"),
                F.max(F.when(x <= F.lit(hi), x)).alias(f"uw{i}"),
                F.count_if((x < F.lit(lo)) | (x > F.lit(hi))).alias(f"nb{i}"),
            ]
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(q1).cast("double").alias("q1"),
                F.lit(med).cast("double").alias("median"),
                F.lit(q3).cast("double").alias("q3"),
                F.col(f"lw{i}").alias("lower_whisker"),
                F.col(f"uw{i}").alias("upper_whisker"),
                F.col(f"nb{i}").cast("bigint").alias("n_beyond"),
            )
        )
    return _long(df.agg(*aggs), structs)
