"""Connected components of a link table by spreading the least label."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, scratch: str) -> DataFrame:
    """``node`` and ``label``, the least node it is linked to directly or through others.

    ``links`` has columns ``a`` and ``b``.  Every step takes the least label among the neighbours
    and then that label's own label, so chains halve.  Steps are written under ``scratch``, a new
    folder all executors reach.
    """
    spark = links.sparkSession
    links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).write.parquet(f"{scratch}/links")
    links = spark.read.parquet(f"{scratch}/links")
    links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select(
        "node", F.least("node", "least").alias("label"), F.lit(True).alias("changed")
    ).write.parquet(f"{scratch}/labels-0")
    for step in count(1):
        labels = spark.read.parquet(f"{scratch}/labels-{step - 1}").select("node", "label")
        near = links.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        best = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("best"))
        beyond = labels.select(F.col("node").alias("best"), F.col("label").alias("further"))
        best.join(beyond, "best").select("node", F.col("further").alias("label"), (F.col("further") != F.col("label")).alias("changed")).write.parquet(
            f"{scratch}/labels-{step}"
        )
        labels = spark.read.parquet(f"{scratch}/labels-{step}")
        if labels.where("changed").isEmpty():
            return labels.select("node", "label")
