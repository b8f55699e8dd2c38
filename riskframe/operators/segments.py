"""Customer segmentation: RFM space, k-means, the high-risk cluster, labels and their joins.

K-means runs Lloyd iterations as DataFrame aggregations over the cached, standardised
customer points.  All starts advance together: each iteration is a single global
aggregation (no shuffle) that assigns every point under every start's centres and sums
coordinates per (start, cluster).  Starts are seeded from a candidate pool picked by a
seeded hash of the customer key, so the result does not depend on partitioning or row
order, and iterations stop only when assignments no longer change, so every customer ends
nearest to its own cluster's mean.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RFM_SPACE = ("recency_days", "frequency", "monetary_total")
SCALED = ("x_recency", "x_frequency", "x_monetary")


# ---------------------------------------------------------------- the scaled RFM space


def rfm_space(rfm: DataFrame, key: str = "account_id", columns: Sequence[str] = RFM_SPACE) -> DataFrame:
    """Key plus recency, frequency and monetary total: nulls as 0, standardised by mean and population std.

    The statistics are a scalar subquery over the customer table, so this stays one lazy plan.
    It is bound to a column once: every mention of a subquery in an expression is planned
    and run again, while a column computed from it is not re-expanded by the optimizer.
    """
    filled = rfm.select(key, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in columns])
    stats = filled.agg(F.struct(*[F.struct(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).alias(c) for c in columns]))
    bound = filled.select("*", stats.scalar().alias("__stats"))
    out = [F.col(key)]
    for c, name in zip(columns, SCALED):
        st = F.col("__stats")[c]
        z = F.when(st["s"] > 0, (F.col(c) - st["m"]) / st["s"]).otherwise(F.lit(0.0))
        out.append(z.alias(name))
    return bound.select(*out)


def standin_clusters(rfm: DataFrame, key: str = "account_id") -> DataFrame:
    """Rule-based clusters: 0 when frequency >= 20, else 1 when recency >= 30 days or unknown, else 2."""
    cluster = (
        F.when(F.col("frequency") >= 20, 0)
        .when(F.col("recency_days").isNull() | (F.col("recency_days") >= 30), 1)
        .otherwise(2)
    )
    return rfm.select(key, cluster.cast("int").alias("cluster"))


# ---------------------------------------------------------------- k-means


def _sq_dist(center) -> Column:
    return sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(SCALED, center)), F.lit(0.0))


def _assign(centers: np.ndarray) -> Column:
    """Index of the nearest centre, lowest index on ties."""
    d = [_sq_dist(c) for c in centers]
    best = F.lit(0)
    best_d = d[0]
    for j in range(1, len(d)):
        best = F.when(d[j] < best_d, F.lit(j)).otherwise(best)
        best_d = F.least(best_d, d[j])
    return best


_STEP_SCHEMA = "start int, cluster int, n long, s0 double, s1 double, s2 double, sse double, changed long"


def _lloyd_step(current: dict, previous: dict, k: int):
    """Per-partition partial sums of one Lloyd step for every active start (NumPy inside the task)."""

    def step(batches):
        acc = {}
        for pdf in batches:
            x = pdf[list(SCALED)].to_numpy(dtype=float)
            if not len(x):
                continue
            for s, centers in current.items():
                d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
                a = d.argmin(axis=1)
                changed = 0
                if previous.get(s) is not None:
                    dp = ((x[:, None, :] - previous[s][None, :, :]) ** 2).sum(axis=2)
                    changed = int((dp.argmin(axis=1) != a).sum())
                sse = float(d[np.arange(len(x)), a].sum())
                for j in range(k):
                    m = a == j
                    sums = x[m].sum(axis=0) if m.any() else np.zeros(len(SCALED))
                    row = acc.setdefault((s, j), [0, np.zeros(len(SCALED)), 0.0, 0])
                    row[0] += int(m.sum())
                    row[1] += sums
                acc[(s, 0)][2] += sse
                acc[(s, 0)][3] += changed
        if acc:
            keys = sorted(acc)
            yield pd.DataFrame({
                "start": [s for s, _ in keys], "cluster": [j for _, j in keys],
                "n": [acc[key][0] for key in keys],
                "s0": [acc[key][1][0] for key in keys], "s1": [acc[key][1][1] for key in keys],
                "s2": [acc[key][1][2] for key in keys],
                "sse": [acc[key][2] for key in keys], "changed": [acc[key][3] for key in keys],
            })

    return step


def _starting_centres(pts: DataFrame, key: str, k: int, starts: int, seed: int) -> dict[int, np.ndarray]:
    """Centres for every start, each drawn from all points with a chance that grows with the
    squared distance to the centres before it.

    The largest ``ln(u) / d2`` over a uniform hash ``u`` makes that draw, so one aggregation
    per step serves all starts.  If no point is left apart from the centres, the first is repeated.
    """
    centres: dict[int, list] = {s: [] for s in range(starts)}
    for step in range(k):
        draws = []
        for s, chosen in centres.items():
            u = (F.pmod(F.xxhash64(F.lit(seed + s), F.lit(step), F.col(key)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
            apart = [sum((F.col(c) - v) ** 2 for c, v in zip(SCALED, centre)) for centre in chosen]
            nearest = F.least(*apart) if len(apart) > 1 else apart[0] if apart else F.lit(1.0)
            draws.append(F.max_by(F.array(*SCALED), F.when(nearest > 0, F.log(u) / nearest)))
        for s, drawn in enumerate(pts.agg(*draws).first()):
            centres[s].append(drawn or centres[s][0])
    return {s: np.array(c) for s, c in centres.items()}


def kmeans(points: DataFrame, key: str = "account_id", k: int = 3, starts: int = 10, seed: int = 42,
           rows_per_task: int = 250_000) -> tuple[DataFrame, np.ndarray, float]:
    """Best-of-``starts`` k-means on the scaled RFM space.

    Each Lloyd iteration of all active starts is one Spark job: every partition computes,
    in NumPy, its points' nearest centre under each start and emits per-(start, cluster)
    counts and coordinate sums; a tiny aggregation combines them.  A start stops when no
    point changes cluster.  Returns (key, cluster), the centres in cluster order and the
    inertia.  Clusters are renumbered by ascending centre as (recency, frequency, monetary).
    """
    from riskframe.session import ship_package

    ship_package(points.sparkSession)
    pts = points.select(key, *SCALED).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Each iteration is one pass over the cached points; size partitions by rows so a
        # small customer table runs in a few tasks and a large one in many.
        n_points = pts.count()
        coords = pts.select(*SCALED).repartition(max(1, math.ceil(n_points / rows_per_task))).persist(
            StorageLevel.MEMORY_AND_DISK)
        if n_points == 0:
            empty = pts.select(key, F.lit(None).cast("int").alias("cluster"))
            return empty, np.zeros((0, len(SCALED))), 0.0
        current = _starting_centres(pts, key, k, starts, seed)
        previous: dict = {s: None for s in range(starts)}
        done: dict = {}
        sse: dict = {}
        while active := {s: c for s, c in current.items() if s not in done}:
            # At most (partitions x starts x k) partial rows come back; they are summed here.
            rows = coords.mapInPandas(_lloyd_step(active, {s: previous[s] for s in active}, k), _STEP_SCHEMA).collect()
            by_start: dict = {}
            for r in rows:
                acc = by_start.setdefault(r.start, {}).setdefault(r.cluster, np.zeros(6))
                acc += [r.n, r.s0, r.s1, r.s2, r.sse, r.changed]
            for s in active:
                stats = by_start.get(s, {})
                sse[s] = float(sum(v[4] for v in stats.values()))
                changed = int(sum(v[5] for v in stats.values()))
                if previous[s] is not None and changed == 0:
                    done[s] = True
                    continue
                means = current[s].copy()
                for j, v in stats.items():
                    if v[0]:
                        means[j] = v[1:4] / v[0]
                previous[s], current[s] = current[s], means
        best = min(range(starts), key=lambda s: (sse[s], s))
        centers = current[best]
        assign = _assign(centers)
        sizes = pts.groupBy(assign.alias("c")).count().collect()
        non_empty = {r.c for r in sizes if r["count"] > 0}
        order = sorted(range(k), key=lambda j: (j not in non_empty, tuple(centers[j]), j))
        relabel = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
        result = pts.select(key, relabel[assign].cast("int").alias("cluster"))
        return result, centers[order], float(sse[best])
    finally:
        pts.unpersist()
        if "coords" in locals():
            coords.unpersist()


# ---------------------------------------------------------------- high-risk cluster


def cluster_scores(rfm: DataFrame, clusters: DataFrame, key: str = "account_id") -> DataFrame:
    """Per non-empty cluster: customers, mean frequency and monetary total, engagement score, high-risk flag.

    score = min-max normalised mean frequency + min-max normalised mean monetary total
    (a zero range contributes 0); the lowest score is high-risk, the lowest id on ties.
    The cluster table has one row per cluster, so its windows are tiny.
    """
    per = (
        clusters.join(rfm.select(key, "frequency", "monetary_total"), key)
        .where(F.col("cluster").isNotNull())
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("customers"), F.avg("frequency").alias("mean_frequency"),
             F.avg("monetary_total").alias("mean_monetary_total"))
    )
    everything = Window.partitionBy()

    def norm(c):
        lo, hi = F.min(c).over(everything), F.max(c).over(everything)
        return F.when(hi > lo, (F.col(c) - lo) / (hi - lo)).otherwise(F.lit(0.0))

    scored = per.withColumn("score", norm("mean_frequency") + norm("mean_monetary_total"))
    first = F.row_number().over(Window.orderBy(F.asc("score"), F.asc("cluster")))
    return scored.select(
        F.col("cluster").cast("int").alias("cluster"),
        F.col("customers").cast("bigint").alias("customers"),
        "mean_frequency", "mean_monetary_total", "score",
        (first == 1).alias("is_high_risk"),
    )


def label_customers(clusters: DataFrame, scores: DataFrame, key: str = "account_id") -> DataFrame:
    """(key, cluster, is_high_risk 0/1) from clusters and the chosen high-risk cluster."""
    chosen = scores.where("is_high_risk").select(F.col("cluster").alias("__hr"))
    hr = chosen.select(F.first("__hr")).scalar()
    return clusters.select(key, "cluster", F.coalesce((F.col("cluster") == hr).cast("int"), F.lit(0)).alias("is_high_risk"))


def cluster_profile(rfm: DataFrame, clusters: DataFrame, scores: DataFrame, key: str = "account_id") -> DataFrame:
    """Per cluster: size, share of all customers, rounded mean/std/min/max of recency, frequency, monetary."""
    joined = clusters.join(rfm.select(key, *RFM_SPACE), key)
    stats = []
    for c, short in zip(RFM_SPACE, ("recency", "frequency", "monetary")):
        x = F.col(c).cast("double")
        stats += [F.avg(x).alias(f"{short}_mean"), F.stddev_samp(x).alias(f"{short}_std"),
                  F.min(x).alias(f"{short}_min"), F.max(x).alias(f"{short}_max")]
    per = joined.where(F.col("cluster").isNotNull()).groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"), *stats)
    total = F.sum("customers").over(Window.partitionBy())
    names = [f"{s}_{m}" for s in ("recency", "frequency", "monetary") for m in ("mean", "std", "min", "max")]
    flags = scores.select("cluster", "is_high_risk")
    return per.join(flags, "cluster", "left").select(
        F.col("cluster").cast("int").alias("cluster"),
        F.col("customers").cast("bigint").alias("customers"),
        F.bround(F.lit(100.0) * F.col("customers") / total, 2).alias("share_pct"),
        *[F.bround(F.col(n), 2).alias(n) for n in names],
        F.coalesce("is_high_risk", F.lit(False)).alias("is_high_risk"),
    )


def cluster_label_crosstab(labels: DataFrame) -> DataFrame:
    """Accounts per cluster and label, with a total row (cluster null) from a rollup."""
    return labels.rollup("cluster").agg(
        F.count_if(F.col("is_high_risk") == 0).alias("low_risk"),
        F.count_if(F.col("is_high_risk") == 1).alias("high_risk"),
        F.count(F.lit(1)).alias("total"),
    ).where(F.col("cluster").isNotNull() | (F.grouping("cluster") == 1)).select(
        F.col("cluster").cast("int").alias("cluster"),
        F.col("low_risk").cast("bigint").alias("low_risk"),
        F.col("high_risk").cast("bigint").alias("high_risk"),
        F.col("total").cast("bigint").alias("total"),
    )


def unique_labels(labels: DataFrame, key: str = "account_id", label: str = "is_high_risk",
                  carry: Sequence[str] = ()) -> DataFrame:
    """One label per key; a key with conflicting labels makes the job fail instead of multiplying rows."""
    agg = labels.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min(label).alias("__lo"), F.max(label).alias("__hi"), *[F.first(c).alias(c) for c in carry]
    )
    checked = F.when(F.col("__lo") == F.col("__hi"), F.col("__lo")).otherwise(
        F.raise_error(F.concat(F.lit("conflicting labels for "), F.col(key).cast("string")))
    )
    return agg.select(key, checked.cast("int").alias(label), *carry)


def attach_labels(transactions: DataFrame, labels: DataFrame, key: str = "account_id",
                  label: str = "is_high_risk", carry: Sequence[str] = ()) -> DataFrame:
    """Left-join one label per customer onto every transaction; unmatched or null keys get 0.

    The label side has one row per customer, so the join never multiplies transactions.
    Spark's adaptive execution broadcasts it when its measured size is small and otherwise
    runs a shuffle join whose skewed partitions (a hot customer) are split.
    """
    per_key = unique_labels(labels, key, label, carry)
    joined = transactions.join(per_key, key, "left")
    return joined.withColumn(label, F.coalesce(F.col(label), F.lit(0)))


def label_summary(customer_labels: DataFrame, transaction_labels: DataFrame, label: str = "is_high_risk") -> DataFrame:
    """Count and share of labels 0 and 1 at customer and transaction grain (four rows, zeros kept)."""

    def grain(df: DataFrame, name: str) -> DataFrame:
        agg = df.agg(F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1"),
                     F.count(F.lit(1)).alias("n"))
        pairs = F.array(F.struct(F.lit(0).alias("is_high_risk"), F.col("n0").alias("count")),
                        F.struct(F.lit(1).alias("is_high_risk"), F.col("n1").alias("count")))
        return agg.select("n", F.explode(pairs).alias("m")).select(
            F.lit(name).alias("grain"),
            F.col("m.is_high_risk").cast("int").alias("is_high_risk"),
            F.col("m.count").cast("bigint").alias("count"),
            F.try_divide(F.lit(100.0) * F.col("m.count"), F.col("n")).alias("pct"),
        )

    return grain(customer_labels, "customer").unionByName(grain(transaction_labels, "transaction"))


def modelling_rows(df: DataFrame, rfm: DataFrame, labels: DataFrame) -> DataFrame:
    """Per transaction: id, label, amount, value and the account's RFM figures, all features double, nulls 0."""
    per_account = labels.join(rfm.select("account_id", "recency_days", "frequency", "monetary_total"), "account_id")
    joined = attach_labels(
        df.select("transaction_id", "account_id", "amount", "value"), per_account,
        carry=("recency_days", "frequency", "monetary_total"),
    )
    feats = ["amount", "value", "recency_days", "frequency", "monetary_total"]
    return joined.select(
        "transaction_id", F.col("is_high_risk").cast("int").alias("is_high_risk"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in feats],
    )
