"""Request validation and risk-scoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.jobs.tables import ledger, table
from riskframe.operators import customers
from riskframe.operators.scoring import SCORE_FEATURES, LogisticScorer, validate_requests
from riskframe.session import output_dir

# The production scoring model: scaling means and stds, then logistic weights and intercept,
# for amount, value, recency_days, frequency and monetary_total in that order.
DEFAULT_MEANS = (1000.0, 1000.0, 30.0, 20.0, 20000.0)
DEFAULT_STDS = (5000.0, 5000.0, 30.0, 20.0, 100000.0)
DEFAULT_WEIGHTS = (0.1, 0.1, 0.8, -0.6, -0.3)
DEFAULT_INTERCEPT = -1.0


def default_scorer() -> LogisticScorer:
    return LogisticScorer(SCORE_FEATURES, DEFAULT_MEANS, DEFAULT_STDS, DEFAULT_WEIGHTS, DEFAULT_INTERCEPT)


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scoring request with accepted / reason and its five values when accepted."""
    return validate_requests(table(spark, data_dir, "score_requests"))


def score_requests(requests: DataFrame, scorer: LogisticScorer) -> tuple[DataFrame, DataFrame]:
    """(scores, rejects): one row per distinct accepted / rejected request id."""
    checked = validate_requests(requests)
    accepted = checked.where("accepted").dropDuplicates(["request_id"])
    scores = scorer.transform(accepted).select("request_id", "risk_probability", "risk_class", "is_high_risk")
    rejects = checked.where(~F.col("accepted")).dropDuplicates(["request_id"]).select("request_id", "received_at", "reason")
    return scores, rejects


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request table; rejects are written beside the scores with their reason.

    Requests are validated and deduplicated in one pass whose result is written once; the
    score and reject tables are then cheap reads of it.
    """
    out = output_dir(spark, "score_batch")
    checked = validate_requests(table(spark, data_dir, "score_requests")).dropDuplicates(["request_id"])
    checked.write.parquet(out + "/validated")
    validated = spark.read.parquet(out + "/validated")
    validated.where(~F.col("accepted")).select("request_id", "received_at", "reason").write.parquet(out + "/rejects")
    scores = default_scorer().transform(validated.where("accepted"))
    scores.select("request_id", "risk_probability", "risk_class", "is_high_risk").write.parquet(out + "/scores")
    return spark.read.parquet(out + "/scores")


def score_ledger(df: DataFrame, scorer: LogisticScorer) -> DataFrame:
    """One score per distinct transaction with an account: its amount and value and its account's RFM."""
    rfm = customers.rfm(df).select("account_id", "recency_days", "frequency", "monetary_total")
    # Repeated rows of a transaction agree; the earliest received copy is kept so the choice is repeatable.
    first = F.min(F.struct("received_at", "account_id", "amount", "value")).alias("r")
    tx = df.where(F.col("account_id").isNotNull()).groupBy("transaction_id").agg(first).select(
        "transaction_id", "r.account_id", "r.amount", "r.value")
    feats = tx.join(rfm, "account_id", "left").select(
        "transaction_id", "account_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in SCORE_FEATURES])
    return scorer.transform(feats).select("transaction_id", "account_id", "risk_probability", "risk_class", "is_high_risk")


def ledger_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every ledger transaction with the production model and write the scores as a table."""
    out = output_dir(spark, "ledger_scores")
    score_ledger(ledger(spark, data_dir), default_scorer()).write.parquet(out)
    return spark.read.parquet(out)
