"""Customer scorecard: binned features, their weight of evidence and each bin's part of the log-odds."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.errors import ValidationError
from riskframe.functions.stats import exact_quantile_values
from riskframe.operators.features import woe_table

BINS = 5
SCORECARD_SCHEMA = "feature string, bin int, upper double, accounts bigint, bads bigint, woe double, iv double, log_odds double"


def _fit_logistic(x: np.ndarray, rows: np.ndarray, bads: np.ndarray) -> np.ndarray:
    """Weights, then the constant, that minimise the summed log loss plus half the sum of squared weights."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.append(np.ones(x.shape[1] - 1), 0.0)

    def loss(beta: np.ndarray) -> float:
        margin = x @ beta
        return float((rows * np.logaddexp(0, margin) - bads * margin).sum() + (penalty * beta**2).sum() / 2)

    beta = np.append(np.zeros(x.shape[1] - 1), np.log(bads.sum() / (rows.sum() - bads.sum())))
    while True:
        p = 1 / (1 + np.exp(-(x @ beta)))
        slope = x.T @ (rows * p - bads) + penalty * beta
        step = np.linalg.solve((x * (rows * p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        while loss(beta - step) > loss(beta) and np.abs(step).max() > 1e-12:
            step = step / 2
        beta = beta - step
        if np.abs(step).max() < 1e-10:
            return beta


def scorecard(accounts: DataFrame, features: Sequence[str], bad: str = "bad") -> DataFrame:
    """One row per feature and bin, and one for the intercept (bin 0).

    ``accounts`` has one row per customer without nulls and ``bad`` as 0 or 1.  Fifths of the
    customers cut each feature into bins, each up to and including ``upper``.  The regression
    sees the customers only as counts per combination of bins, so the fit does not grow with them.
    """
    cuts = {f: sorted(set(q)) for f, q in exact_quantile_values(accounts, features, [k / BINS for k in range(1, BINS)], between=False).items() if q[0] is not None}
    if not cuts:
        raise ValidationError("no accounts to build a scorecard from")
    binned = accounts.select(F.col(bad).alias("bad"), *(
        (F.lit(1) + sum(((F.col(f) > cut).cast("int") for cut in cuts[f]), F.lit(0))).cast("string").alias(f) for f in features
    ))
    combined = binned.groupBy(*features).agg(F.count("*").alias("accounts"), F.sum("bad").alias("bads")).collect()
    bads = np.array([r["bads"] for r in combined], float)
    rows = np.array([r["accounts"] for r in combined], float)
    if not 0 < bads.sum() < rows.sum():
        raise ValidationError("a scorecard needs good and bad accounts")
    levels = {(r["feature"], r["level"]): r for r in woe_table(binned, features, "bad").collect()}
    x = np.array([[levels[f, r[f]]["woe"] for f in features] for r in combined])
    weights = _fit_logistic(x, rows, bads)
    card = [("intercept", 0, None, None, None, None, None, float(weights[-1]))]
    for (feature, level), r in sorted(levels.items()):
        k = int(level)
        upper = cuts[feature][k - 1] if k <= len(cuts[feature]) else None
        card.append((feature, k, upper, r["events"] + r["non_events"], r["events"], r["woe"], r["iv"], float(weights[features.index(feature)] * r["woe"])))
    return accounts.sparkSession.createDataFrame(card, SCORECARD_SCHEMA)
