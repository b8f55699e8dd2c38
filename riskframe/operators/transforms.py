"""Row-wise feature columns: calendar parts, logs, interactions, and the critical-column filter.

All are narrow projections that Spark fuses into the scan's whole-stage code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.time import is_night, utc_date, utc_hour, utc_weekday


def temporal_features(df: DataFrame, time_col: str = "transaction_start_time", prefix: str = "transaction_") -> DataFrame:
    """Adds UTC hour, day, weekday (Monday 0), month, quarter, year and 0/1 weekend and night flags.

    A null time gives null parts and 0 flags.
    """
    ts = F.col(time_col)
    day = utc_date(ts)
    hour = utc_hour(ts)
    dow = utc_weekday(ts)
    return df.withColumns(
        {
            f"{prefix}hour": hour,
            f"{prefix}day": F.dayofmonth(day),
            f"{prefix}dow": dow,
            f"{prefix}month": F.month(day),
            f"{prefix}quarter": F.quarter(day),
            f"{prefix}year": F.year(day),
            "is_weekend": F.coalesce((dow >= 5).cast("int"), F.lit(0)),
            "is_night_transaction": F.coalesce(is_night(hour).cast("int"), F.lit(0)),
        }
    )


def _numeric_present(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [c for c in columns if c in df.columns and isinstance(df.schema[c].dataType, T.NumericType)]


def log_features(df: DataFrame, columns: Sequence[str] = ("amount",), epsilon: float = 1.0,
                 overwrite_with_abs: bool = False) -> DataFrame:
    """Adds ``{c}_log = ln(|x| + epsilon)``; absent or non-numeric columns are skipped.

    With ``overwrite_with_abs`` the source column is replaced by its magnitude.
    """
    out = {}
    for c in _numeric_present(df, columns):
        out[f"{c}_log"] = F.log(F.abs(F.col(c).cast("double")) + F.lit(float(epsilon)))
        if overwrite_with_abs:
            out[c] = F.abs(F.col(c))
    return df.withColumns(out) if out else df


def log1p_features(df: DataFrame, columns: Sequence[str] = ("amount",), epsilon: float = 1.0) -> DataFrame:
    """Adds ``{c}_log = ln(1 + |x| + epsilon)``, the feature-preparation variant; the source stays."""
    out = {f"{c}_log": F.log1p(F.abs(F.col(c).cast("double")) + F.lit(float(epsilon))) for c in _numeric_present(df, columns)}
    return df.withColumns(out) if out else df


def default_pairs(columns: Sequence[str], reach: int = 2) -> list[tuple[str, str]]:
    """Each column paired with the next ``reach`` columns."""
    return [(a, columns[j]) for i, a in enumerate(columns) for j in range(i + 1, min(i + 1 + reach, len(columns)))]


def interaction_features(df: DataFrame, pairs: Sequence[tuple[str, str]] | None = None,
                         columns: Sequence[str] = ("amount", "value", "fraud_result")) -> DataFrame:
    """Adds ``{a}_x_{b} = a * b`` as double for each pair; pairs naming unknown columns are skipped."""
    present = [c for c in columns if c in df.columns]
    pairs = default_pairs(present) if pairs is None else pairs
    out = {
        f"{a}_x_{b}": F.col(a).cast("double") * F.col(b).cast("double")
        for a, b in pairs
        if a in df.columns and b in df.columns
    }
    return df.withColumns(out) if out else df


def drop_incomplete(df: DataFrame, critical: Sequence[str] = ("transaction_id", "account_id", "amount",
                                                             "transaction_start_time")) -> DataFrame:
    """Keeps rows with a value in every critical column that exists; empty strings count as values."""
    present = [c for c in critical if c in df.columns]
    return df.dropna(how="any", subset=present) if present else df
