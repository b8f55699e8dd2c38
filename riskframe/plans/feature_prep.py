"""Default per-customer feature preparation, fitted once and reusable on other ledgers.

Stages: behaviour aggregation (reference time frozen at fit) -> mean fill -> IQR clip
-> standard scaling, each over the fourteen behaviour features.  The fitted result is a
``PipelineModel``: it saves and loads with the standard ML persistence, and applying it
to another ledger reuses every statistic learned at fit.

During ``fit`` the per-customer table is persisted once and each statistic is one
aggregation over it, so the ledger itself is scanned twice (reference time and
aggregation), whatever the number of stages.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.errors import ValidationError
from riskframe.operators.customers import BEHAVIOUR_FEATURES, customer_behaviour, time_literal
from riskframe.operators.features import MissingValueImputer, OutlierCapper, Scaler, TopNBinner, WoEEncoder
from riskframe.operators.transforms import log1p_features
from riskframe.sources.ledger import check_structure


class BehaviourAggregatorModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Turns a ledger into the per-customer behaviour table, recency measured from a fixed time."""

    referenceMicros = Param(Params._dummy(), "referenceMicros", "reference time, epoch microseconds", TypeConverters.toInt)
    customerCol = Param(Params._dummy(), "customerCol", "customer key column", TypeConverters.toString)

    def __init__(self, referenceMicros: int | None = None, customerCol: str = "account_id"):
        super().__init__()
        self._set(customerCol=customerCol)
        if referenceMicros is not None:
            self._set(referenceMicros=int(referenceMicros))

    def _transform(self, df: DataFrame) -> DataFrame:
        ref = time_literal(self.getOrDefault(self.referenceMicros))
        return customer_behaviour(df, customer_col=self.getOrDefault(self.customerCol), reference=ref)


class BehaviourAggregator(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the reference time (latest event time of the fit ledger)."""

    customerCol = Param(Params._dummy(), "customerCol", "customer key column", TypeConverters.toString)

    def __init__(self, customerCol: str = "account_id"):
        super().__init__()
        self._set(customerCol=customerCol)

    def _fit(self, df: DataFrame) -> BehaviourAggregatorModel:
        ref = df.agg(F.max(F.unix_micros("transaction_start_time"))).first()[0]
        if ref is None:
            raise ValidationError("ledger has no valid transaction time")
        return BehaviourAggregatorModel(int(ref), self.getOrDefault(self.customerCol))


def fit_feature_state(ledger: DataFrame, features=BEHAVIOUR_FEATURES, customer_col: str = "account_id") -> PipelineModel:
    """Fit the default preparation on a ledger (structure check first)."""
    check_structure(ledger)
    aggregator = BehaviourAggregator(customer_col).fit(ledger)
    customers = aggregator.transform(ledger).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return PipelineModel([aggregator, *_customer_stages(features).fit(customers).stages])
    finally:
        customers.unpersist()


def _customer_stages(features) -> Pipeline:
    return Pipeline(stages=[
        MissingValueImputer(numericCols=list(features), strategy="mean"),
        OutlierCapper(list(features), method="iqr", multiplier=1.5),
        Scaler(list(features), method="standard"),
    ])


def apply_feature_state(state: PipelineModel, ledger: DataFrame, features=BEHAVIOUR_FEATURES,
                        customer_col: str = "account_id") -> DataFrame:
    """Model-ready features: the key plus each feature as double."""
    out = state.transform(ledger)
    return out.select(customer_col, *[F.col(c).cast("double").alias(c) for c in features])


def model_ready_features(ledger: DataFrame, path: str, features=BEHAVIOUR_FEATURES, customer_col: str = "account_id") -> DataFrame:
    """The default preparation fitted on a ledger and applied to it.

    The per-customer table is aggregated once and written to ``path``, a new folder all
    executors reach; every stage reads it from there.
    """
    check_structure(ledger)
    BehaviourAggregator(customer_col).fit(ledger).transform(ledger).write.parquet(path)
    customers = ledger.sparkSession.read.parquet(path)
    out = _customer_stages(features).fit(customers).transform(customers)
    return out.select(customer_col, *[F.col(c).cast("double").alias(c) for c in features])


class LogAmounts(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``{c}_log = ln(|x| + 2)`` for each input column."""

    inputCols = Param(Params._dummy(), "inputCols", "numeric columns", TypeConverters.toListString)

    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        self._set(inputCols=list(inputCols or ()))

    def _transform(self, df: DataFrame) -> DataFrame:
        return log1p_features(df, self.getOrDefault(self.inputCols))


def transaction_preparation(
    top_levels: dict[str, int], numeric=("amount", "value"), log=("amount",), target: str = "fraud_result",
    binning: bool = True, woe: bool = True, scaler: str = "standard",
) -> tuple[Pipeline, list[str]]:
    """Preparation of single transactions, and the feature columns it makes.

    In order: rare levels folded into Other, missing numbers filled by their mean, IQR capping,
    logs, weight of evidence of the categories, scaling (``standard`` or ``minmax``).
    ``binning`` and ``woe`` switch their stages off; no columns in ``log`` leaves out the logs.
    Fitted, the pipeline saves and loads as one; the target column passes through unchanged.
    """
    categories = list(top_levels)
    made = [*numeric, *(f"{c}_log" for c in log), *(f"{c}_woe" for c in categories if woe)]
    stages = [
        *([TopNBinner(top_levels)] if binning else []),
        MissingValueImputer(numericCols=list(numeric), strategy="mean"),
        OutlierCapper(list(numeric), method="iqr"),
        *([LogAmounts(list(log))] if log else []),
        *([WoEEncoder(categories, target)] if woe else []),
        Scaler(made, method=scaler),
    ]
    return Pipeline(stages=stages), made
