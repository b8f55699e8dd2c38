"""riskframe: customer-risk analytics on transaction ledgers, built on Spark.

The package turns a payment ledger into per-customer features, proxy risk labels,
trained classifiers and risk scores.  Every step is a DataFrame transformation or a
``pyspark.ml`` stage, so the same code runs on a laptop and on a cluster.

Layout:

* ``sources``    reading and writing tables (ledger ingest, data dictionary, run log)
* ``functions``  column expressions (time parsing, UTC calendar parts, safe ratios)
* ``operators``  single analytics steps (quality checks, profiles, aggregates,
                 fitted feature transforms, segmentation, splits, metrics, scoring)
* ``plans``      multi-step jobs composed from operators (reports, feature preparation,
                 training)
* ``streaming``  Structured Streaming versions of ingest, RFM and scoring
* ``jobs``       one function per named query, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
