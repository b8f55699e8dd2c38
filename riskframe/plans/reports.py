"""Report jobs that combine many checks or profiles into one long-format table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.errors import ValidationError
from riskframe.functions.stats import exact_quantile_values
from riskframe.operators import profile, quality
from riskframe.sources.ledger import REQUIRED_COLUMNS

REPORT_SCHEMA = "check_name string, subject string, metric string, value double, status string"


def _rows(df: DataFrame, check: str, subject, metrics: dict, status=None) -> DataFrame:
    """Long rows (check, subject, metric, value, status) from a wide check result."""
    structs = []
    for metric, value in metrics.items():
        st = status(metric) if callable(status) else (status if status is not None else F.lit("ok"))
        structs.append(F.struct(F.lit(metric).alias("metric"), value.cast("double").alias("value"), st.alias("status")))
    return df.select(F.lit(check).alias("check_name"), subject.cast("string").alias("subject"),
                     F.explode(F.array(*structs)).alias("m")).select("check_name", "subject", "m.metric", "m.value",
                                                                    "m.status")


def validation_report(raw: DataFrame, typed: DataFrame, target: str = "fraud_result",
                      numeric=("amount", "value", "fraud_result"), null_warn_pct: float = 50.0,
                      corr_threshold: float = 0.7, row_key=None) -> DataFrame:
    """Structure, types, missing values, duplicates, IQR outliers, class balance and collinearity.

    A failed structure check returns only the structure rows; a missing target column is fatal.
    Rows that agree in ``row_key`` (default: all columns) are copies.
    """
    if target not in typed.columns:
        raise ValidationError(f"target column {target!r} is missing")
    structure = quality.structure_check(typed, REQUIRED_COLUMNS)
    s = structure.first()
    st = F.lit("ok" if s.ok else "fail")
    out = _rows(structure, "structure", F.lit("table"),
                {"row_count": F.col("row_count"), "missing_columns": F.size("missing_columns")}, st)
    if not s.ok:
        return out
    types = quality.type_check(raw)
    parts = [
        out,
        _rows(types, "types", F.col("column_name"), {"matches": F.col("matches").cast("int")},
              F.when(F.col("matches"), F.lit("ok")).otherwise(F.lit("warn"))),
        _rows(quality.missing_values(typed, null_warn_pct), "missing", F.col("column_name"),
              {"null_count": F.col("null_count"), "null_pct": F.col("null_pct")},
              lambda m: F.when((F.lit(m) == "null_pct") & (F.col("null_pct") > null_warn_pct), F.lit("warn")).otherwise(F.lit("ok"))),
        _rows(quality.duplicate_rows(typed, {"all": row_key or typed.columns}), "duplicates", F.lit("table"),
              {"duplicate_members": F.col("duplicate_members")}),
        _rows(quality.outliers_iqr(typed, list(numeric)), "outliers_iqr", F.col("column_name"),
              {"outlier_count": F.col("outlier_count"), "outlier_pct": F.col("outlier_pct")}),
        _rows(quality.class_distribution(typed, target), "class_balance", F.col("class_value"),
              {"count": F.col("count"), "share": F.col("share")},
              F.when(F.col("warn"), F.lit("warn")).otherwise(F.lit("ok"))),
        _rows(quality.collinear_pairs(typed, list(numeric), corr_threshold), "collinearity",
              F.concat_ws("|", "col_a", "col_b"), {"r": F.col("r")}, F.lit("warn")),
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def eda_profile(typed: DataFrame) -> DataFrame:
    """Every exploratory profile in one long table: (section, column_name, item, metric, value)."""

    def long(df: DataFrame, section: str, column, item, metrics: list[str]) -> DataFrame:
        structs = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
        return df.select(F.lit(section).alias("section"), column.cast("string").alias("column_name"),
                         item.cast("string").alias("item"), F.explode(F.array(*structs)).alias("m")).select(
            "section", "column_name", "item", "m.metric", "m.value")

    overview = profile.column_overview(typed)
    # Fitted once and shared: quartiles (summary, box plot) and count/std/range (histogram, density).
    quartiles = exact_quantile_values(typed, profile.NUMERIC, [0.25, 0.5, 0.75])
    stats = profile.column_stats(typed, profile.NUMERIC)
    sections = [
        long(overview, "column_overview", F.col("column_name"), F.concat_ws(":", "data_type", "role"),
             ["position", "non_null_count"]),
        long(profile.numeric_summary(typed, quartiles=quartiles), "numeric_summary", F.col("column_name"), F.lit(None),
             ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        long(profile.skewness(typed), "skewness", F.col("column_name"), F.lit(None), ["n", "g1", "g1_corrected"]),
        long(profile.histogram(typed, stats=stats), "histogram", F.col("column_name"), F.col("bin"), ["bin_lower", "bin_upper", "count"]),
        long(profile.density(typed, stats=stats), "density", F.col("column_name"), F.col("point"), ["x", "density"]),
        long(profile.top_categories(typed), "top_categories", F.col("column_name"), F.col("level"), ["rank", "count"]),
        long(quality.correlation_matrix(typed), "correlation", F.col("col_a"), F.col("col_b"), ["r"]),
        long(profile.box_stats(typed, quartiles=quartiles), "box_stats", F.col("column_name"), F.lit(None),
             ["q1", "median", "q3", "lower_whisker", "upper_whisker", "n_beyond"]),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out
