"""Fitted feature transforms as persistable ``pyspark.ml`` stages.

Each ``Estimator.fit`` runs one aggregation over all its columns and keeps the small
result (levels, fill values, fences, scales, WoE tables) as a JSON parameter of the
``Model``; ``Model.transform`` is a plain projection with those values as literals, so
it never rescans the training data.  All stages save and load with ``Pipeline`` /
``PipelineModel``.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.numeric import clip
from riskframe.functions.stats import exact_quantile_values, pearson

OTHER = "Other"


class _HasColumns(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns the stage reads and rewrites", TypeConverters.toListString)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)


class _StateModel(Model, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """A model whose fitted state is one JSON parameter."""

    state = Param(Params._dummy(), "state", "fitted statistics as JSON", TypeConverters.toString)

    def __init__(self, inputCols: list[str] | None = None, state: dict | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=list(inputCols))
        if state is not None:
            self._set(state=json.dumps(state, sort_keys=True))

    @property
    def fitted(self) -> dict:
        return json.loads(self.getOrDefault(self.state))


class _ColumnsEstimator(Estimator, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, inputCols: Sequence[str]):
        super().__init__()
        self._set(inputCols=list(inputCols))

    def _present(self, df: DataFrame) -> list[str]:
        return [c for c in self.getInputCols() if c in df.columns]


def _lit(v) -> Column:
    return F.lit(None).cast("double") if v is None else F.lit(float(v))


# ---------------------------------------------------------------- top-N binning


class TopNBinnerModel(_StateModel):
    """Keeps each column's fitted levels; any other value, null or unseen, becomes 'Other'."""

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, levels in self.fitted.items():
            if c in df.columns:
                keep = F.col(c).isin(levels) if levels else F.lit(False)
                out[c] = F.when(keep, F.col(c)).otherwise(F.lit(OTHER))
        return df.withColumns(out) if out else df


class TopNBinner(_ColumnsEstimator):
    """Learns the N most frequent non-null levels per column (count desc, then value asc, byte order)."""

    topN = Param(Params._dummy(), "topN", "levels kept per column, as JSON {column: n}", TypeConverters.toString)

    def __init__(self, top_n: dict[str, int]):
        super().__init__(list(top_n))
        self._set(topN=json.dumps(top_n))

    def _fit(self, df: DataFrame) -> TopNBinnerModel:
        top_n = json.loads(self.getOrDefault(self.topN))
        cols = [c for c in top_n if c in df.columns]
        stacked = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])).alias("m")
        ).select("m.*")
        counts = stacked.where(F.col("v").isNotNull()).groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
        rank = F.row_number().over(Window.partitionBy("c").orderBy(F.desc("n"), F.asc("v")))
        limits = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(int(top_n[c])))])
        # The literal bound (largest N) lets Spark cut each partition to its top rows before
        # the shuffle by column; the per-column N applies after.
        widest = max([int(top_n[c]) for c in cols], default=0)
        kept = counts.select("c", "v", rank.alias("r")).where((F.col("r") <= widest) & (F.col("r") <= limits[F.col("c")]))
        levels = {c: [] for c in cols}
        for row in kept.orderBy("c", "r").collect():
            levels[row.c].append(row.v)
        return TopNBinnerModel(cols, levels)


# ---------------------------------------------------------------- one-hot


class OneHotModel(_StateModel):
    """Replaces each column by boolean ``{c}_{level}`` indicators for the fitted levels and ``{c}_nan``."""

    def _transform(self, df: DataFrame) -> DataFrame:
        state = self.fitted
        cols = []
        taken = {name.lower() for name in df.columns if name not in state}

        def free(name: str) -> str:
            """The name, numbered if it differs from an earlier one in case only."""
            number, unique = 1, name
            while unique.lower() in taken:
                number += 1
                unique = f"{name}_{number}"
            taken.add(unique.lower())
            return unique

        for name in df.columns:
            if name not in state:
                cols.append(F.col(name))
                continue
            x = F.col(name)
            for level in state[name]:
                cols.append(F.coalesce(x == F.lit(level), F.lit(False)).alias(free(f"{name}_{level}")))
            cols.append(x.isNull().alias(free(f"{name}_nan")))
        return df.select(*cols)


class OneHot(_ColumnsEstimator):
    """Learns sorted non-null levels per column, dropping the first when ``drop_first``.

    With ``max_levels`` above 0 it fails when a column has more levels; by default all are encoded.
    """

    dropFirst = Param(Params._dummy(), "dropFirst", "drop the first sorted level", TypeConverters.toBoolean)
    maxLevels = Param(Params._dummy(), "maxLevels", "refuse columns with more levels", TypeConverters.toInt)

    def __init__(self, inputCols: Sequence[str], drop_first: bool = True, max_levels: int = 0):
        super().__init__(inputCols)
        self._set(dropFirst=drop_first, maxLevels=max_levels)

    def _fit(self, df: DataFrame) -> OneHotModel:
        cols = self._present(df)
        cap = self.getOrDefault(self.maxLevels)
        stacked = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])).alias("m")
        ).select("m.*").where(F.col("v").isNotNull()).distinct()
        sizes = {r.c: r.n for r in stacked.groupBy("c").agg(F.count(F.lit(1)).alias("n")).collect()}
        too_many = {c: n for c, n in sizes.items() if 0 < cap < n}
        if too_many:
            raise ValueError(f"too many levels for one-hot encoding: {too_many}")
        levels = {c: [] for c in cols}
        for r in stacked.orderBy("c", "v").collect():
            levels[r.c].append(r.v)
        if self.getOrDefault(self.dropFirst):
            levels = {c: v[1:] for c, v in levels.items()}
        return OneHotModel(cols, levels)


# ---------------------------------------------------------------- imputation


class ImputerModel(_StateModel):
    def _transform(self, df: DataFrame) -> DataFrame:
        state = self.fitted
        out = {}
        for c, spec in state.items():
            if c not in df.columns:
                continue
            if spec["kind"] == "numeric":
                out[c] = F.coalesce(F.col(c).cast("double"), _lit(spec["fill"]))
            else:
                fill = F.lit(spec["fill"]).cast("string")
                out[c] = F.coalesce(F.col(c), fill)
        return df.withColumns(out) if out else df


class MissingValueImputer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fills numeric columns by mean, median or mode (as double) and text columns by their mode.

    Modes break ties to the smallest value.  A column without any value stays null.
    """

    numericCols = Param(Params._dummy(), "numericCols", "numeric columns", TypeConverters.toListString)
    textCols = Param(Params._dummy(), "textCols", "text columns", TypeConverters.toListString)
    strategy = Param(Params._dummy(), "strategy", "mean, median or most_frequent", TypeConverters.toString)

    def __init__(self, numericCols: Sequence[str] = (), textCols: Sequence[str] = (), strategy: str = "mean"):
        super().__init__()
        if strategy not in ("mean", "median", "most_frequent"):
            raise ValueError(f"unknown numeric strategy {strategy!r}")
        self._set(numericCols=list(numericCols), textCols=list(textCols), strategy=strategy)

    def _fit(self, df: DataFrame) -> ImputerModel:
        num = [c for c in self.getOrDefault(self.numericCols) if c in df.columns]
        txt = [c for c in self.getOrDefault(self.textCols) if c in df.columns]
        how = self.getOrDefault(self.strategy)
        middle = exact_quantile_values(df, num, [0.5]) if how == "median" and num else {}
        aggs = []
        for i, c in enumerate(num):
            x = F.col(c).cast("double")
            stat = F.lit(middle[c][0]) if middle else F.avg(x) if how == "mean" else F.mode(x, deterministic=True)
            aggs.append(stat.alias(f"n{i}"))
        aggs += [F.mode(F.col(c), deterministic=True).alias(f"t{i}") for i, c in enumerate(txt)]
        row = df.agg(*aggs).first() if aggs else None
        state = {c: {"kind": "numeric", "fill": row[f"n{i}"]} for i, c in enumerate(num)}
        state.update({c: {"kind": "text", "fill": row[f"t{i}"]} for i, c in enumerate(txt)})
        return ImputerModel(num + txt, state)


# ---------------------------------------------------------------- outlier capping


class OutlierCapperModel(_StateModel):
    """Clips values to the fitted [lo, hi]; nulls stay null, rows are never removed."""

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {c: clip(F.col(c).cast("double"), lo, hi) for c, (lo, hi) in self.fitted.items() if c in df.columns}
        return df.withColumns(out) if out else df


class OutlierCapper(_ColumnsEstimator):
    """Learns clip bounds: IQR fences ``q1 - k*IQR, q3 + k*IQR`` or ``mean -/+ z * sample std``."""

    method = Param(Params._dummy(), "method", "iqr or zscore", TypeConverters.toString)
    multiplier = Param(Params._dummy(), "multiplier", "IQR multiplier k", TypeConverters.toFloat)
    threshold = Param(Params._dummy(), "threshold", "z-score threshold", TypeConverters.toFloat)

    def __init__(self, inputCols: Sequence[str], method: str = "iqr", multiplier: float = 1.5, threshold: float = 3.0):
        super().__init__(inputCols)
        if method not in ("iqr", "zscore"):
            raise ValueError(f"unknown capping method {method!r}")
        self._set(method=method, multiplier=multiplier, threshold=threshold)

    def _fit(self, df: DataFrame) -> OutlierCapperModel:
        cols = self._present(df)
        state = {}
        if self.getOrDefault(self.method) == "iqr":
            k = self.getOrDefault(self.multiplier)
            quartiles = exact_quantile_values(df, cols, [0.25, 0.75])
            for c in cols:
                q = quartiles[c]
                if q is None or q[0] is None:
                    state[c] = (None, None)
                else:
                    q1, q3 = float(q[0]), float(q[1])
                    state[c] = (q1 - k * (q3 - q1), q3 + k * (q3 - q1))
        else:
            z = self.getOrDefault(self.threshold)
            row = df.agg(*[x for i, c in enumerate(cols) for x in (
                F.avg(F.col(c).cast("double")).alias(f"m{i}"), F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}"))]).first()
            for i, c in enumerate(cols):
                m, s = row[f"m{i}"], row[f"s{i}"]
                state[c] = (None, None) if s is None or m is None else (m - z * s, m + z * s)
        return OutlierCapperModel(cols, state)


# ---------------------------------------------------------------- scaling


class ScalerModel(_StateModel):
    """Applies the fitted scaling; ``inverse`` maps scaled values back."""

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, (shift, scale) in self.fitted.items():
            if c not in df.columns:
                continue
            x = F.col(c).cast("double")
            if shift is None:
                out[c] = x
            elif scale is None or scale == 0:
                out[c] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                out[c] = (x - F.lit(float(shift))) / F.lit(float(scale))
        return df.withColumns(out) if out else df

    def inverse(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, (shift, scale) in self.fitted.items():
            if c in df.columns and shift is not None:
                out[c] = F.col(c) * F.lit(float(scale or 0.0)) + F.lit(float(shift))
        return df.withColumns(out) if out else df


class Scaler(_ColumnsEstimator):
    """Standard scaling by mean and *population* std, or min-max; a constant column maps to 0."""

    method = Param(Params._dummy(), "method", "standard or minmax", TypeConverters.toString)

    def __init__(self, inputCols: Sequence[str], method: str = "standard"):
        super().__init__(inputCols)
        if method not in ("standard", "minmax"):
            raise ValueError(f"unknown scaler {method!r}")
        self._set(method=method)

    def _fit(self, df: DataFrame) -> ScalerModel:
        cols = self._present(df)
        standard = self.getOrDefault(self.method) == "standard"
        aggs = []
        for i, c in enumerate(cols):
            x = F.col(c).cast("double")
            aggs += [F.avg(x), F.stddev_pop(x)] if standard else [F.min(x), F.max(x)]
            aggs[-2], aggs[-1] = aggs[-2].alias(f"a{i}"), aggs[-1].alias(f"b{i}")
        row = df.agg(*aggs).first()
        state = {}
        for i, c in enumerate(cols):
            a, b = row[f"a{i}"], row[f"b{i}"]
            if a is None:
                state[c] = (None, None)
            elif standard:
                state[c] = (float(a), float(b))
            else:
                state[c] = (float(a), float(b) - float(a))
        return ScalerModel(cols, state)


# ---------------------------------------------------------------- weight of evidence

CLIP_LOW, CLIP_HIGH = 1e-10, 1 - 1e-10


def woe_table(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Per (feature, level): events, non-events, clipped shares p1 and p0, woe, and the feature's iv.

    Each feature uses its rows where both feature and target are non-null; a feature
    whose rows hold fewer than two target classes gives no rows.  Totals per feature
    aggregate the per-level counts (map-side combined) and join back as a table with one
    row per feature, so no task holds all levels of a feature.
    """
    stacked = df.where(F.col(target).isNotNull()).select(
        F.col(target).cast("int").alias("__y"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level")) for c in features])).alias("m"),
    ).select("m.feature", "m.level", "__y").where(F.col("level").isNotNull())
    counts = stacked.groupBy("feature", "level").agg(
        F.count_if(F.col("__y") == 1).alias("events"),
        F.count_if(F.col("__y") == 0).alias("non_events"),
        F.count_if(~F.col("__y").isin(0, 1)).alias("__other"),
    )
    totals = counts.groupBy("feature").agg(
        F.sum("events").alias("__ev"), F.sum("non_events").alias("__nev"), F.sum("__other").alias("__oth"))
    with_totals = counts.join(totals, "feature").where((F.col("__ev") > 0) & (F.col("__nev") > 0) & (F.col("__oth") == 0))

    def share(n, total):
        return F.least(F.greatest(F.try_divide(F.col(n).cast("double"), F.col(total)), F.lit(CLIP_LOW)), F.lit(CLIP_HIGH))

    shares = with_totals.select(
        "feature", "level",
        F.col("events").cast("bigint").alias("events"),
        F.col("non_events").cast("bigint").alias("non_events"),
        share("events", "__ev").alias("p1"),
        share("non_events", "__nev").alias("p0"),
    ).withColumn("woe", F.log(F.col("p1") / F.col("p0")))
    iv = shares.groupBy("feature").agg(F.sum((F.col("p1") - F.col("p0")) * F.col("woe")).alias("iv"))
    return shares.join(iv, "feature")


class WoEModel(_StateModel):
    """Adds ``{c}_woe``: the level's weight of evidence; null or unseen levels give 0."""

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c in self.getInputCols():
            if c not in df.columns:
                continue
            table = self.fitted["woe"].get(c, {})
            if table:
                lookup = F.create_map(*[x for lvl, w in table.items() for x in (F.lit(lvl), F.lit(float(w)))])
                out[f"{c}_woe"] = F.coalesce(lookup[F.col(c).cast("string")], F.lit(0.0))
            else:
                out[f"{c}_woe"] = F.lit(0.0)
        return df.withColumns(out) if out else df

    def information_values(self) -> dict[str, float]:
        return dict(self.fitted["iv"])


class WoEEncoder(_ColumnsEstimator):
    """Learns per-level weight of evidence against a binary target (see ``woe_table``)."""

    targetCol = Param(Params._dummy(), "targetCol", "binary target column", TypeConverters.toString)

    def __init__(self, inputCols: Sequence[str], targetCol: str = "fraud_result"):
        super().__init__(inputCols)
        self._set(targetCol=targetCol)

    def _fit(self, df: DataFrame) -> WoEModel:
        cols = self._present(df)
        target = self.getOrDefault(self.targetCol)
        if target not in df.columns:
            return WoEModel(cols, {"woe": {}, "iv": {}})
        woe, iv = {c: {} for c in cols}, {}
        for r in woe_table(df, cols, target).select("feature", "level", "woe", "iv").collect():
            woe[r.feature][r.level] = r.woe
            iv[r.feature] = r.iv
        return WoEModel(cols, {"woe": {c: t for c, t in woe.items() if t}, "iv": iv})


def information_value(table: DataFrame) -> DataFrame:
    """(feature, iv, rank) from a ``woe_table``: rank 1 is the highest iv, ties by feature name."""
    per_feature = table.groupBy("feature").agg(F.first("iv").alias("iv"))
    rank = F.row_number().over(Window.orderBy(F.desc("iv"), F.asc("feature")))
    return per_feature.select("feature", "iv", rank.cast("int").alias("rank"))


# ---------------------------------------------------------------- collinearity pruning


def collinear_drops(df: DataFrame, columns: Sequence[str], threshold: float = 0.7) -> DataFrame:
    """Which columns to drop: j is dropped when any earlier column (dropped or not) has |r| > threshold.

    All pairwise correlations come from one aggregation pass.
    """
    pairs = [(i, j) for j in range(len(columns)) for i in range(j)]
    row = df.agg(*[pearson(columns[i], columns[j]).alias(f"r{i}_{j}") for i, j in pairs]).first() if pairs else {}
    out = []
    for j, c in enumerate(columns):
        because = None
        for i in range(j):
            r = row[f"r{i}_{j}"]
            if r is not None and not math.isnan(r) and abs(r) > threshold:
                because = columns[i]
                break
        out.append((c, j, because is not None, because))
    return df.sparkSession.createDataFrame(out, "column_name string, position int, dropped boolean, dropped_because string")
