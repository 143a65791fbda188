"""Merging captured XML readings documents into a readings store.

Documents are validated (invalid ones quarantined with their reason), their measures keyed
by the device's serial and clock, and upserted on ``(meter_id, ts)``.  The store is Parquet
partitioned by ``day`` and ``version``: an upsert writes the merged rows of every day it
touches as a new version, and readers take each day's newest version that a record beside the
store lists as complete.  Of several values the largest is kept.  Nothing is deleted,
and a rerun writes a version equal to the one before it.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.functions.columns import day_of
from meterlytics.sources.xml import parsed, reject_reason, snapshot_measures


def read_versioned(spark: SparkSession, store: str) -> DataFrame:
    """Rows of the newest version of each day, of those written in full."""
    rows = spark.read.parquet(store).join(spark.read.parquet(f"{store}.versions").distinct(), "version", "left_semi")
    newest = rows.groupBy("day").agg(F.max("version").alias("version"))
    return rows.join(newest, ["day", "version"], "left_semi")


def _existing(spark: SparkSession, store: str) -> DataFrame | None:
    try:
        return read_versioned(spark, store)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def xml_snapshot_decode(spark: SparkSession, payloads: DataFrame, defs: DataFrame, store: str, quarantine: str) -> DataFrame:
    """Validate, parse and upsert XML readings into ``store``; returns the merged measures
    ``(meter_id, ts, api_no, csv_code, value)`` of this run's documents."""
    checked = parsed(payloads).withColumn("reject_reason", reject_reason())
    checked.filter(F.col("reject_reason").isNotNull()).select("meter_id", "ts", "payload", "reject_reason").write.mode(
        "append"
    ).parquet(quarantine)
    measures = snapshot_measures(payloads, defs)
    names = sorted(r["csv_code"] for r in measures.select("csv_code").distinct().filter(F.col("csv_code").isNotNull()).collect())
    wide = (
        measures.filter(F.col("csv_code").isNotNull())
        .groupBy("meter_id", "ts")
        .pivot("csv_code", names)
        .agg(F.max("value"))
        .withColumn("day", day_of("ts"))
    )
    version = F.lit(time.time_ns()).cast("long").alias("version")
    old = _existing(spark, store)
    if old is not None:
        touched = wide.select("day").distinct()
        before = old.join(touched, "day", "left_semi").drop("version")
        cols = [c for c in names if c in before.columns]
        merged = wide.alias("n").join(before.alias("o"), ["meter_id", "ts", "day"], "full_outer")
        keep = [c for c in before.columns if c not in ("meter_id", "ts", "day") and c not in names]
        wide = merged.select(
            "meter_id",
            "ts",
            "day",
            *[F.greatest(F.col(f"n.{c}"), F.col(f"o.{c}")).alias(c) if c in cols else F.col(f"n.{c}").alias(c) for c in names],
            *[F.col(f"o.{c}").alias(c) for c in keep],
        )
    wide.withColumn("version", version).write.mode("append").partitionBy("day", "version").parquet(store)
    spark.range(1).select(version).write.mode("append").parquet(f"{store}.versions")
    return measures
