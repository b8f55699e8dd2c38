"""Data-quality checks on a ledger.

Each check is one aggregation pass that covers all its columns at once, returning a
small long-format DataFrame.  Thresholds, when a check compares against fitted bounds,
are learned in a first pass whose one-row result comes to the driver as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.stats import approx_quantiles, exact_quantile_values, pearson
from riskframe.sources.ledger import REQUIRED_COLUMNS

# Expected ledger column types: name -> accepted SQL type names.
EXPECTED_TYPES = {
    "transaction_id": ("string", ("string",)),
    "account_id": ("string", ("string",)),
    "product_category": ("string", ("string",)),
    "channel_id": ("string", ("string",)),
    "pricing_strategy": ("string", ("string",)),
    "country_code": ("string", ("string",)),
    "provider_id": ("string", ("string",)),
    "transaction_start_time": ("string", ("string",)),
    "amount": ("double", ("double",)),
    "value": ("double", ("double",)),
    "fraud_result": ("integer", ("int", "bigint")),
}


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def structure_check(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row: row_count, missing required columns (sorted) and ok."""
    missing = sorted(c for c in required if c not in df.columns)
    missing_col = F.array(*[F.lit(m) for m in missing]).cast("array<string>")
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        missing_col.alias("missing_columns"),
        ((F.col("row_count") > 0) & F.lit(not missing)).alias("ok"),
    )


def type_check(df: DataFrame, expected: dict = EXPECTED_TYPES) -> DataFrame:
    """One row per expected column present: expected and actual type names and whether they match."""
    rows = []
    for name, (label, accepted) in expected.items():
        if name in df.columns:
            actual = df.schema[name].dataType.simpleString().lower()
            rows.append((name, label, actual, actual in accepted))
    schema = "column_name string, expected_type string, actual_type string, matches boolean"
    return _spark(df).createDataFrame(rows, schema)


def missing_values(df: DataFrame, threshold_pct: float = 50.0) -> DataFrame:
    """Null count and share per column with at least one null; flags shares above the threshold."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    long = counts.select(
        "__rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count")) for i, c in enumerate(cols)])
        ).alias("m"),
    )
    pct = F.lit(100.0) * F.col("m.null_count") / F.col("__rows")
    return long.where(F.col("m.null_count") > 0).select(
        F.col("m.column_name").alias("column_name"),
        F.col("m.null_count").cast("bigint").alias("null_count"),
        pct.alias("null_pct"),
        (pct > F.lit(float(threshold_pct))).alias("above_threshold"),
    )


def _together(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The columns of a key, with equal keys in one partition of bounded size.

    Few rows share a key here.  Grouping where they lie would keep nearly all rows of an input
    split in memory, to no avail.
    """
    return df.select(*key).repartition(*key)


def _duplicates_over(df: DataFrame, label: str, subset: Sequence[str]) -> DataFrame:
    if any(c not in df.columns for c in subset):
        return _spark(df).createDataFrame([(label, 0, 0)], "subset string, duplicate_members bigint, surplus_rows bigint")
    groups = _together(df, subset).groupBy(*subset).count().where(F.col("count") > 1)
    return groups.agg(
        F.lit(label).alias("subset"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("duplicate_members"),
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
    )


def duplicate_rows(df: DataFrame, subsets: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Rows in repeated groups (all members) and surplus rows, per column subset; null equals null."""
    subsets = subsets or {"all": df.columns, "transaction_id": ["transaction_id"]}
    out = None
    for label, cols in subsets.items():
        part = _duplicates_over(df, label, cols)
        out = part if out is None else out.unionByName(part)
    return out


def _quartile_bounds(df: DataFrame, columns: Sequence[str], k: float, approx: bool) -> dict:
    if approx:
        stats = df.agg(*[approx_quantiles(c, [0.25, 0.75]).alias(c) for c in columns]).first()
        quartiles = {c: stats[c] for c in columns}
    else:
        quartiles = exact_quantile_values(df, columns, [0.25, 0.75])
    bounds = {}
    for c in columns:
        q = quartiles[c]
        if q is None or q[0] is None:
            bounds[c] = (None, None, None, None)
        else:
            q1, q3 = float(q[0]), float(q[1])
            iqr = q3 - q1
            bounds[c] = (q1, q3, q1 - k * iqr, q3 + k * iqr)
    return bounds


def iqr_bounds(df: DataFrame, columns: Sequence[str], k: float = 1.5, approx: bool = False) -> dict:
    """Per column (q1, q3, lower fence, upper fence) of the non-null values."""
    return _quartile_bounds(df, columns, k, approx)


def outliers_iqr(df: DataFrame, columns: Sequence[str] = ("amount", "value", "fraud_result"), k: float = 1.5,
                 approx: bool = False) -> DataFrame:
    """Values strictly outside the IQR fences, counted per column; share over all rows."""
    bounds = iqr_bounds(df, columns, k, approx)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        _, _, lo, hi = bounds[c]
        x = F.col(c)
        cond = (x < F.lit(lo)) | (x > F.lit(hi)) if lo is not None else F.lit(False)
        aggs.append(F.count_if(cond).alias(f"__o{i}"))
    counts = df.agg(*aggs)
    structs = []
    for i, c in enumerate(columns):
        q1, q3, lo, hi = bounds[c]
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(q1).cast("double").alias("q1"),
                F.lit(q3).cast("double").alias("q3"),
                F.lit(lo).cast("double").alias("lower"),
                F.lit(hi).cast("double").alias("upper"),
                F.col(f"__o{i}").cast("bigint").alias("outlier_count"),
            )
        )
    return counts.select("__rows", F.explode(F.array(*structs)).alias("m")).select(
        "m.*", (F.lit(100.0) * F.col("m.outlier_count") / F.col("__rows")).alias("outlier_pct")
    )


def outliers_zscore(df: DataFrame, columns: Sequence[str] = ("amount", "value", "fraud_result"),
                    threshold: float = 3.0, ddof: int = 1) -> DataFrame:
    """Values with |x - mean| / std > threshold per column (sample std by default); share over all rows."""
    std = F.stddev_samp if ddof == 1 else F.stddev_pop
    stats = df.agg(*[F.struct(F.avg(c).alias("m"), std(F.col(c).cast("double")).alias("s")).alias(c) for c in columns]).first()
    aggs = [F.count(F.lit(1)).alias("__rows")]
    structs = []
    for i, c in enumerate(columns):
        m, s = stats[c]["m"], stats[c]["s"]
        if s is not None and s > 0:
            cond = F.abs(F.col(c) - F.lit(m)) / F.lit(s) > F.lit(float(threshold))
        else:
            cond = F.lit(False)
        aggs.append(F.count_if(cond).alias(f"__o{i}"))
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(m).cast("double").alias("mean"),
                F.lit(s).cast("double").alias("std"),
                F.col(f"__o{i}").cast("bigint").alias("outlier_count"),
            )
        )
    return df.agg(*aggs).select("__rows", F.explode(F.array(*structs)).alias("m")).select(
        "m.*", (F.lit(100.0) * F.col("m.outlier_count") / F.col("__rows")).alias("outlier_pct")
    )


def class_distribution(df: DataFrame, target: str = "fraud_result", warn_below: float = 0.001) -> DataFrame:
    """Count and share per non-null class (share over all rows); warn when the rarest class is very rare.

    Totals come from a window over the per-class counts, which hold one row per class.
    """
    per_class = df.groupBy(target).agg(F.count(F.lit(1)).alias("count"))
    everything = Window.partitionBy()
    total = F.sum("count").over(everything)
    classes = F.count(target).over(everything)
    smallest = F.min(F.when(F.col(target).isNotNull(), F.col("count"))).over(everything)
    with_totals = per_class.select(
        target, "count", total.alias("__total"), classes.alias("__classes"), smallest.alias("__smallest")
    )
    warn = (F.col("__classes") >= 2) & (F.col("__smallest") / F.col("__total") < F.lit(warn_below))
    return with_totals.where(F.col(target).isNotNull()).select(
        F.col(target).cast("int").alias("class_value"),
        F.col("count").cast("bigint").alias("count"),
        (F.col("count") / F.col("__total")).alias("share"),
        F.col("__total").cast("bigint").alias("total"),
        F.coalesce(warn, F.lit(False)).alias("warn"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str] = ("amount", "value", "fraud_result")) -> DataFrame:
    """Pearson r for every ordered pair of columns (itself included), in one pass."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    agg = df.agg(*[pearson(a, b).alias(f"__r{k}") for k, (a, b) in enumerate(pairs)])
    structs = []
    for k, (a, b) in enumerate(pairs):
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"__r{k}").alias("r")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), F.col(f"__r{k}").alias("r")))
    return agg.select(F.explode(F.array(*structs)).alias("m")).select(
        "m.col_a", "m.col_b", F.col("m.r").cast("double").alias("r")
    )


def collinear_pairs(df: DataFrame, columns: Sequence[str] = ("amount", "value", "fraud_result"),
                    threshold: float = 0.7) -> DataFrame:
    """Pairs i < j (column order) with |r| above the threshold, signed r."""
    order = {c: i for i, c in enumerate(columns)}
    m = correlation_matrix(df, columns)
    index = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    return m.where((index[F.col("col_a")] < index[F.col("col_b")]) & (F.abs("r") > F.lit(threshold)))


def quality_summary(df: DataFrame, customer_col: str = "account_id", time_col: str = "transaction_start_time",
                    row_key: Sequence[str] | None = None) -> DataFrame:
    """Shape, completeness, surplus duplicate rows, distinct customers and event-date range in one row.

    Rows that agree in ``row_key`` (default: all columns) are copies.  Only the key and a few
    partial results are shuffled.
    """
    from riskframe.functions.time import utc_date

    cols = df.columns
    nulls_in_row = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
    figures = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(nulls_in_row).alias("__null_cells"),
        F.count_distinct(customer_col).alias("distinct_customers"),
        F.min(time_col).alias("__first"),
        F.max(time_col).alias("__last"),
    )
    summary = figures.crossJoin(_together(df, row_key or cols).distinct().agg(F.count(F.lit(1)).alias("__distinct")))  # one row each
    rows = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")

    def fmt(c):
        return F.coalesce(F.date_format(utc_date(F.col(c)), "yyyy-MM-dd"), F.lit("Unknown"))

    return summary.select(
        rows.alias("row_count"),
        F.lit(len(cols)).cast("int").alias("column_count"),
        (F.lit(1.0) - F.try_divide(F.col("__null_cells").cast("double"), rows * F.lit(len(cols)))).alias("completeness"),
        (rows - F.col("__distinct")).cast("bigint").alias("surplus_duplicates"),
        F.col("distinct_customers").cast("bigint").alias("distinct_customers"),
        fmt("__first").alias("first_date"),
        fmt("__last").alias("last_date"),
    )


def data_dictionary(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per ledger column: non-null count, null share and the matching dictionary definition.

    Names match after trimming white space, removing underscores and ignoring case; among
    several matching entries the smallest trimmed name (byte order) wins.
    """
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(f"__c{i}") for i, c in enumerate(cols)])
    profile = counts.select(
        "__rows",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"), F.col(f"__c{i}").alias("non_null_count"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("m"),
    ).select(
        "m.column_name",
        "m.position",
        F.col("m.non_null_count").cast("bigint").alias("non_null_count"),
        (F.lit(100.0) * (F.col("__rows") - F.col("m.non_null_count")) / F.col("__rows")).alias("null_pct"),
        F.lower(F.regexp_replace(F.col("m.column_name"), "_", "")).alias("__key"),
    )
    trimmed = F.regexp_replace(F.col("column_name"), r"^\s+|\s+$", "")
    entries = (
        dictionary.select(trimmed.alias("__name"), F.col("definition"))
        .select(F.lower(F.regexp_replace("__name", "_", "")).alias("__key"), "__name", "definition")
        .groupBy("__key")
        .agg(F.min_by("definition", "__name").alias("definition"))
    )
    return (
        profile.join(entries, "__key", "left")
        .orderBy("position")
        .select("column_name", "non_null_count", "null_pct", "definition")
    )
