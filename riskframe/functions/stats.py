"""Aggregate expressions for column statistics, built so that many columns share one pass."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pearson(a: str, b: str) -> Column:
    """Pearson r over rows where both are non-null; null when undefined (n < 2 or a constant side).

    Spark's ``corr`` raises on a constant column under ANSI mode, so r is assembled from
    sample covariance and standard deviations of the pairwise-complete values.
    """
    x = F.when(F.col(b).isNotNull(), F.col(a).cast("double"))
    y = F.when(F.col(a).isNotNull(), F.col(b).cast("double"))
    if a == b:
        return F.when(F.stddev_samp(x) > 0, F.lit(1.0))
    denominator = F.stddev_samp(x) * F.stddev_samp(y)
    return F.when(denominator > 0, F.covar_samp(x, y) / denominator)


def approx_quantiles(c: str, probs: list[float], accuracy: int = 10_000) -> Column:
    """Greenwald-Khanna quantiles: each is an actual value whose rank is within n/accuracy of p*n."""
    return F.percentile_approx(F.col(c).cast("double"), F.array(*[F.lit(float(p)) for p in probs]), accuracy)


def skewness_g1(c: str) -> Column:
    """Uncorrected sample skewness m3 / m2^1.5 (Spark's ``skewness``); null when m2 = 0."""
    return F.skewness(F.col(c).cast("double"))


def _cell(x: Column, least: float, greatest: float, cells: int) -> Column:
    """Which of ``cells`` equal parts of a range a value lies in; both ends and what lies outside have cells of their own."""
    part = F.try_divide(x / 2 - F.lit(least / 2), F.lit(greatest / 2 - least / 2))  # halves: the width of any range is finite
    inner = F.when(part.isNull() | F.isnan(part), 0).otherwise(F.least(F.floor(part * cells), F.lit(cells - 1)))
    return (
        F.when(x < least, -2).when(x == least, -1).when(x > greatest, cells + 1).when(x == greatest, cells).otherwise(inner).cast("int")
    )


def exact_quantile_values(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], accuracy: int = 10_000, cells: int = 4096, between: bool = True
) -> dict[str, list[float | None]]:
    """Exact quantiles of each column; None without values.

    They are interpolated between order statistics, or, without ``between``, the smallest value
    that at least the given share of the values does not exceed.

    Approximate quantiles give a narrow range around every wanted rank.  Values are then counted
    by cells of that range, and the cell that holds the rank is the next range, until it holds one
    value only.  This takes two or three passes; each shuffles at most ``cells`` counts per range
    and partition, whatever the number of rows, and a handful of rows reach the driver.
    """
    margin = 2.0 / accuracy
    around = [min(max(p + d, 0.0), 1.0) for p in probs for d in (-margin, margin)]
    first = df.agg(*(x for i, c in enumerate(columns) for x in (F.count(c).alias(f"n{i}"), approx_quantiles(c, around, accuracy).alias(f"b{i}")))).first()
    sizes = {c: first[f"n{i}"] for i, c in enumerate(columns)}
    place = lambda p, n: p * (n - 1) if between else max(math.ceil(round(p * n, 6)) - 1, 0)
    places = {c: [place(p, n) for p in probs] for c, n in sizes.items() if n}
    wanted: dict[tuple, set[int]] = {}
    for i, c in enumerate(columns):
        for k, at in enumerate(places.get(c, [])):
            wanted.setdefault((c, *first[f"b{i}"][2 * k : 2 * k + 2]), set()).update((math.floor(at), math.ceil(at)))

    found: dict[tuple[str, int], float] = {}
    while wanted:
        ranges, ranks = list(wanted), F.array(*(F.array(*(F.lit(r).cast("long") for r in sorted(w))) for w in wanted.values()))
        wanted = {}
        values = [
            F.struct(F.lit(k).alias("range"), _cell(F.col(c).cast("double"), least, greatest, cells).alias("cell"), F.col(c).cast("double").alias("x"))
            for k, (c, least, greatest) in enumerate(ranges)
        ]
        counts = df.select(F.inline(F.array(*values))).where("x is not null").groupBy("range", "cell").agg(
            F.count("*").alias("n"), F.min("x").alias("least"), F.max("x").alias("greatest")
        )
        upto = counts.withColumn("upto", F.sum("n").over(Window.partitionBy("range").orderBy("cell")))
        inside = F.filter(ranks[F.col("range")], lambda r: (r < F.col("upto")) & (r >= F.col("upto") - F.col("n")))
        for row in upto.select("range", "least", "greatest", (F.col("least") == F.col("greatest")).alias("one"), inside.alias("ranks")).where(F.size("ranks") > 0).collect():
            column = ranges[row["range"]][0]
            if row["one"]:
                found |= {(column, r): row["least"] for r in row["ranks"]}
            else:
                wanted.setdefault((column, row["least"], row["greatest"]), set()).update(row["ranks"])

    def value(c: str, at: float) -> float:
        low, high = found[c, math.floor(at)], found[c, math.ceil(at)]
        return low if low == high else low + (high - low) * (at - math.floor(at))

    return {c: [value(c, at) for at in places[c]] if c in places else [None] * len(probs) for c in columns}
