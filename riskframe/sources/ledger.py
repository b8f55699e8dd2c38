"""The transaction ledger: declared schema, structure check and typing.

The raw ledger arrives with event times as text, possibly NaN amounts and inconsistent
time formats.  ``typed_ledger`` turns it into the *typed ledger* that every other job
reads: one row per input row, times parsed as UTC timestamps (unparsable text becomes
null, the row stays), NaN amounts and values become null, text columns untouched.
"""

from __future__ import annotations

import csv
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.errors import ValidationError
from riskframe.functions.numeric import nan_to_null
from riskframe.functions.time import parse_event_time

# Columns every ledger must carry (names compared exactly).
REQUIRED_COLUMNS = (
    "transaction_id",
    "account_id",
    "amount",
    "value",
    "product_category",
    "channel_id",
    "pricing_strategy",
    "fraud_result",
    "transaction_start_time",
    "country_code",
    "provider_id",
)

# Declared schema of the delivered ledger, in stored column order.
RAW_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("subscription_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("provider_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("channel_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("transaction_start_time", T.StringType()),
        T.StructField("pricing_strategy", T.StringType()),
        T.StructField("fraud_result", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

TYPED_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.TimestampType() if f.name == "transaction_start_time" else f.dataType)
        for f in RAW_LEDGER_SCHEMA.fields
    ]
)

NUMERIC_COLUMNS = ("amount", "value", "fraud_result")
CATEGORICAL_COLUMNS = ("product_category", "channel_id", "pricing_strategy", "country_code", "provider_id")
ROW_KEY = ("transaction_id", "received_at")


def missing_required(columns, required=REQUIRED_COLUMNS) -> list[str]:
    present = set(columns)
    return sorted(c for c in required if c not in present)


def check_structure(df: DataFrame, required=REQUIRED_COLUMNS) -> None:
    """Fail fast: raise ValidationError when the table lacks a required column or is empty.

    The column test reads only the schema; the emptiness test stops at the first row.
    """
    missing = missing_required(df.columns, required)
    if missing:
        raise ValidationError(f"ledger lacks required columns: {missing}")
    if df.isEmpty():
        raise ValidationError("ledger is empty")


def _numeric(c: Column, target: T.DataType) -> Column:
    """Coerce to a number: text goes through double so '1.0' is a valid integer."""
    as_double = nan_to_null(c.try_cast("double"))
    return as_double if isinstance(target, T.DoubleType) else F.when(
        as_double == F.floor(as_double), as_double
    ).try_cast(target)


def coerce_ledger(raw: DataFrame) -> DataFrame:
    """Type a raw ledger: parse event time as UTC, NaN to null, numbers coerced; rows never dropped.

    Columns the declared schema does not know pass through unchanged at the end.
    """
    cols = []
    for f in RAW_LEDGER_SCHEMA.fields:
        if f.name not in raw.columns:
            continue
        c = F.col(f.name)
        stored = raw.schema[f.name].dataType
        if f.name == "transaction_start_time":
            c = c if isinstance(stored, (T.TimestampType, T.TimestampNTZType)) else parse_event_time(c.cast("string"))
            c = c.cast("timestamp")
        elif stored == f.dataType:
            c = nan_to_null(c) if isinstance(f.dataType, T.DoubleType) else c
        elif isinstance(f.dataType, (T.DoubleType, T.IntegerType)):
            c = _numeric(c, f.dataType)
        elif isinstance(f.dataType, T.StringType):
            c = c.cast("string")
        elif isinstance(f.dataType, T.TimestampType):
            c = c.try_cast("timestamp")
        cols.append(c.alias(f.name))
    known = {f.name for f in RAW_LEDGER_SCHEMA.fields}
    cols += [F.col(c) for c in raw.columns if c not in known]
    return raw.select(*cols)


def _plain_path(uri: str) -> str:
    """A file's path as Spark reads it: decoded, and with no character taken for a pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(uri))


def _text_columns(header: str) -> T.StructType:
    """The columns that a header line names."""
    names = next(csv.reader([header.lstrip("\ufeff")]), [])
    return T.StructType([T.StructField(name or f"_c{k}", T.StringType()) for k, name in enumerate(names)])


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV files, whatever order each has its columns in; empty text becomes null.

    Files with the same header are read together, under their own column names.  A column that
    only some files have is null for the others, but a file that lacks a required column which
    others have fails the read.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("header"), F.monotonically_increasing_id().alias("at"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
    )
    headers = lines.where("start = 0").groupBy("file").agg(F.min_by("header", "at").alias("header"))
    groups = headers.groupBy("header").agg(F.collect_list("file").alias("files")).orderBy("header").collect()
    options = {"header": True, "multiLine": True, "quote": '"', "escape": '"'}
    parts = [spark.read.options(**options).schema(_text_columns(r["header"])).csv([_plain_path(uri) for uri in r["files"]]) for r in groups]
    if not parts:
        return spark.createDataFrame([], T.StructType())
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part, allowMissingColumns=True)
    for part in parts:
        lacking = [c for c in missing_required(part.columns) if c in whole.columns]
        if lacking:
            raise ValidationError(f"a ledger file lacks required columns: {lacking}")
    return whole.select(*(F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in whole.columns))


def read_raw_ledger(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the delivered ledger under the declared schema.

    Parquet keeps its stored types (checked against the schema by name); CSV columns are
    named by each file's header and read as text, then typed by ``coerce_ledger``.
    """
    if fmt == "csv":
        return _read_csv(spark, path)
    stored = spark.read.parquet(path)
    declared = [f for f in RAW_LEDGER_SCHEMA.fields if f.name in stored.columns]
    extra = [f for f in stored.schema.fields if f.name not in {d.name for d in declared}]
    if all(stored.schema[f.name].dataType == f.dataType for f in declared):
        return spark.read.schema(T.StructType(declared + extra)).parquet(path)
    return stored


def typed_ledger(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Lazily typed ledger (no structure check, no write) for jobs that only read it."""
    return coerce_ledger(read_raw_ledger(spark, path, fmt))


def ingest_ledger(spark: SparkSession, path: str, out_path: str, fmt: str = "parquet") -> DataFrame:
    """Load the raw ledger, check its structure, type it and write the typed ledger table.

    The structure check runs before anything is written, so a bad delivery leaves no output.
    Returns the written table read back.
    """
    raw = read_raw_ledger(spark, path, fmt)
    check_structure(raw)
    coerce_ledger(raw).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)
