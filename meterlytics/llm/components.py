"""Connected components of a large graph by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlytics.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is linked to over any number of edges (a, b).

    Each round takes the smallest root among the neighbours, then the root of that root, which
    halves long chains. Rounds are written to the shared work folder and end when no root changes.
    """
    spark = edges.sparkSession
    folder = new_work_dir(spark, "components")
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).filter("a <> b").distinct()
    both.write.parquet(f"{folder}/edges")
    links = spark.read.parquet(f"{folder}/edges")
    links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("root")).write.parquet(f"{folder}/0")
    step, changed = 0, 1
    while changed:
        roots = spark.read.parquet(f"{folder}/{step}")
        near = links.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, F.col("node") == F.col("a")).select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jump = roots.select(F.col("node").alias("_at"), F.col("root").alias("_next"))
        lower = lower.join(jump, F.col("root") == F.col("_at"), "left").select("node", "old", F.least("root", "_next").alias("root"))
        step += 1
        lower.write.parquet(f"{folder}/{step}")
        changed = spark.read.parquet(f"{folder}/{step}").filter("old <> root").limit(1).count()
    return spark.read.parquet(f"{folder}/{step}").select("node", "root")
