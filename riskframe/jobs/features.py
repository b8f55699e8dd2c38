"""Feature jobs: row-wise transforms, fitted encoders and the default customer preparation."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.jobs.tables import ledger
from riskframe.operators import customers, features, transforms
from riskframe.operators.customers import BEHAVIOUR_FEATURES
from riskframe.plans import feature_prep
from riskframe.plans.feature_prep import apply_feature_state, fit_feature_state
from riskframe.session import output_dir
from riskframe.sources.ledger import check_structure
from riskframe.functions.time import utc_timestamp_literal

ROW_KEY = ["transaction_id", "received_at"]
WOE_FEATURES = ["product_category", "channel_id", "provider_id", "pricing_strategy"]
# Levels kept per categorical column by top-N binning.
TOP_LEVELS = {"product_category": 5, "channel_id": 3, "provider_id": 10, "pricing_strategy": 4}


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC calendar parts and weekend/night flags per transaction."""
    out = transforms.temporal_features(ledger(spark, data_dir))
    return out.select(*ROW_KEY, "transaction_hour", "transaction_day", "transaction_dow", "transaction_month",
                      "transaction_quarter", "transaction_year", "is_weekend", "is_night_transaction")


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(|amount| + 1) per transaction."""
    return transforms.log_features(ledger(spark, data_dir)).select(*ROW_KEY, "amount", "amount_log")


def log1p_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + |amount| + 1) per transaction."""
    return transforms.log1p_features(ledger(spark, data_dir)).select(*ROW_KEY, "amount", "amount_log")


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise products of the numeric columns, each with the next two."""
    out = transforms.interaction_features(ledger(spark, data_dir))
    return out.select(*ROW_KEY, "amount_x_value", "amount_x_fraud_result", "value_x_fraud_result")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows with a value in every critical column."""
    return transforms.drop_incomplete(ledger(spark, data_dir))


def top_n_binning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent levels kept per categorical column, the rest folded into Other."""
    df = ledger(spark, data_dir)
    model = features.TopNBinner(TOP_LEVELS).fit(df)
    return model.transform(df).select(*ROW_KEY, *TOP_LEVELS)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boolean indicator columns per categorical level seen at fit, plus _nan."""
    df = ledger(spark, data_dir)
    cols = ["product_category", "channel_id", "pricing_strategy", "country_code", "provider_id"]
    model = features.OneHot(cols, drop_first=False).fit(df)
    return model.transform(df.select(*ROW_KEY, *cols))


def impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fill for numeric columns, most frequent value for text columns."""
    df = ledger(spark, data_dir)
    num = ["amount", "value", "fraud_result"]
    txt = ["product_category", "channel_id", "pricing_strategy", "country_code", "provider_id"]
    model = features.MissingValueImputer(numericCols=num, textCols=txt, strategy="mean").fit(df)
    return model.transform(df).select(*ROW_KEY, *num, *txt)


def _fitted_on_ledger(spark, data_dir, estimator) -> DataFrame:
    df = ledger(spark, data_dir)
    return estimator.fit(df).transform(df).select(*ROW_KEY, "amount", "value")


def cap_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts and values clipped to their 1.5 IQR fences."""
    return _fitted_on_ledger(spark, data_dir, features.OutlierCapper(["amount", "value"], method="iqr"))


def cap_outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts and values clipped to mean +/- 3 sample standard deviations."""
    return _fitted_on_ledger(spark, data_dir, features.OutlierCapper(["amount", "value"], method="zscore"))


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts and values standardised by mean and population std."""
    return _fitted_on_ledger(spark, data_dir, features.Scaler(["amount", "value"], method="standard"))


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts and values rescaled to [0, 1] by the fitted min and max."""
    return _fitted_on_ledger(spark, data_dir, features.Scaler(["amount", "value"], method="minmax"))


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of evidence for fraud of each categorical level."""
    df = ledger(spark, data_dir)
    model = features.WoEEncoder(WOE_FEATURES, "fraud_result").fit(df)
    return model.transform(df).select(*ROW_KEY, *[f"{c}_woe" for c in WOE_FEATURES])


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical features ranked by information value for fraud."""
    return features.information_value(features.woe_table(ledger(spark, data_dir), WOE_FEATURES, "fraud_result"))


def woe_iv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-level WoE table with event counts and the feature's information value."""
    table = features.woe_table(ledger(spark, data_dir), WOE_FEATURES, "fraud_result")
    return table.select("feature", "level", "events", "non_events", "woe", "iv")


def prune_collinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which behaviour features to drop because an earlier one correlates above 0.7."""
    behaviour = customers.customer_behaviour(ledger(spark, data_dir))
    return features.collinear_drops(behaviour, list(BEHAVIOUR_FEATURES), 0.7)


def model_ready_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default customer preparation fitted and applied on the same ledger."""
    return feature_prep.model_ready_features(ledger(spark, data_dir), output_dir(spark, "model_ready_features"))


def transaction_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full preparation per transaction, fitted on the ledger, saved, reloaded and applied to it."""
    df = ledger(spark, data_dir)
    check_structure(df)
    preparation, made = feature_prep.transaction_preparation(TOP_LEVELS)
    path = output_dir(spark, "transaction_features") + "/state"
    preparation.fit(df).write().save(path)
    return PipelineModel.load(path).transform(df).select(*ROW_KEY, "fraud_result", *made)


# Rows received before this instant form the earlier data the state is fitted on.
ROUNDTRIP_CUTOFF = "2025-05-01T00:00:00Z"


def feature_state_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preparation on earlier rows, save it, reload it and apply it to the whole ledger."""
    df = ledger(spark, data_dir)
    earlier = df.where(F.col("received_at") < utc_timestamp_literal(ROUNDTRIP_CUTOFF))
    state = fit_feature_state(earlier)
    path = output_dir(spark, "feature_state") + "/state"
    state.write().save(path)
    return apply_feature_state(PipelineModel.load(path), df)
