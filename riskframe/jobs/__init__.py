"""Named jobs: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet`` (``ledger``,
``score_requests``, ``model_runs``, ``holdout_scores``, ``variable_definitions``).
Every job returns a DataFrame; jobs that also write tables write them under
``spark.checkpoint.dir``.
"""
