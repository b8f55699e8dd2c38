import math

import pytest

from riskframe.jobs import evaluation as eval_jobs
from riskframe.jobs import scoring as scoring_jobs
from riskframe.jobs import splits as split_jobs

SQL_CHECKED = [
    (eval_jobs, "classification_metrics"), (eval_jobs, "roc_auc"), (eval_jobs, "model_leaderboard"),
    (eval_jobs, "latest_promoted_model"), (eval_jobs, "promote_best_model"),
    (scoring_jobs, "request_validation"), (scoring_jobs, "score_batch"), (scoring_jobs, "ledger_risk_scoring"),
]


def test_promotions_pile_up_in_one_log(spark, sf001, tmp_path):
    log = str(tmp_path / "log")
    eval_jobs.table(spark, sf001, "model_runs").write.parquet(log)
    first, second = (eval_jobs.promote_best_model(spark, sf001, log).first() for _ in range(2))
    assert second["version"] == first["version"] + 1
    rows = spark.read.parquet(log).where(f"run_id = {first['run_id']}").select("params", "cv_roc_auc").distinct()
    assert rows.count() == 1 and rows.first()["params"] is not None
