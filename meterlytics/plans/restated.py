"""A stored daily energy report that late logs bring up to date, day by day.

The report is kept in versions. The first holds every day; a later one holds only the days that new log files
touch. Readers take each day's newest version that a record beside the report lists as complete.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.functions.columns import day_of
from meterlytics.operators.energy import daily_energy_facts, energy_per_day, energy_per_day_from
from meterlytics.operators.quality import densify_days
from meterlytics.plans.ingest import ingest_new_log_files, read_store
from meterlytics.sources.logs import log_readings

DAY = ["meter_id", "day"]


def _write(spark: SparkSession, rows: DataFrame, report: str) -> int:
    version = time.time_ns()
    rows.withColumn("version", F.lit(version).cast("long")).write.mode("append").partitionBy("version").parquet(report)
    spark.range(1).select(F.lit(version).cast("long").alias("version")).write.mode("append").parquet(f"{report}.versions")
    return version


def _versions(spark: SparkSession, report: str) -> DataFrame:
    return spark.read.parquet(report).join(spark.read.parquet(f"{report}.versions"), "version", "left_semi")


def write_daily_energy(spark: SparkSession, readings: DataFrame, report: str) -> None:
    """Start a report: energy per meter and day over all ``readings``."""
    _write(spark, energy_per_day(readings), report)


def read_daily_energy(spark: SparkSession, report: str) -> DataFrame:
    """The report as ``energy_per_day`` would give it over everything loaded so far."""
    rows = _versions(spark, report)
    values = [c for c in rows.columns if c not in (*DAY, "version")]
    newest = rows.groupBy(*DAY).agg(F.max_by(F.struct(*values), "version").alias("v")).select(*DAY, "v.*")
    # Days without readings between an old range and a restated day outside it.
    return densify_days(newest, {"complete": F.lit(False)}).select(*DAY, *values)


def restate_daily_energy(
    spark: SparkSession, readings: DataFrame, log_files: DataFrame, store: str, ledger: str, report: str, out: str
) -> DataFrame:
    """Load the log files that the ledger lacks into ``store`` and restate the days they touch in ``report``.

    The report covers ``readings`` and what the store held before. Only readings of the touched days are added up again. Returns a row per
    meter and touched day: ``new_readings`` (accepted lines), and the energy of all phases and completeness before and
    after. File lists and rejected lines go below ``out``.
    """
    _, entries = ingest_new_log_files(spark, log_files, store, ledger, f"{out}/file_lists", f"{out}/rejected_log_lines")
    new = log_readings(log_files.join(entries.select("path"), "path", "left_semi"), [])
    touched_path = f"{out}/touched/{time.time_ns()}"
    new.groupBy("meter_id", day_of("ts").alias("day")).agg(F.count(F.lit(1)).alias("new_readings")).write.parquet(touched_path)
    touched = spark.read.parquet(touched_path)
    first, last = touched.agg(F.min("day"), F.max("day")).first()
    before = _versions(spark, report).groupBy(*DAY).agg(F.max_by(F.struct("all_phases", "complete"), "version").alias("old"))

    whole = readings.unionByName(read_store(spark, store, ledger).drop("source_file", "run", "day"), allowMissingColumns=True)
    # The span of the touched days reaches the scan as a filter; the join then keeps only the days themselves.
    if first:
        whole = whole.filter((F.col("ts") >= F.lit(first).cast("timestamp")) & (F.col("ts") < F.date_add(F.lit(last), 1).cast("timestamp")))
    whole = whole.withColumn("_day", day_of("ts")).join(touched.select("meter_id", F.col("day").alias("_day")), ["meter_id", "_day"], "left_semi").drop("_day")
    restated = energy_per_day_from(daily_energy_facts(whole)).join(touched.select(*DAY), DAY, "left_semi")
    version = _write(spark, restated, report)
    after = spark.read.parquet(report).filter(F.col("version") == version)
    return (
        touched.join(after, DAY)
        .join(before, DAY, "left")
        .select(*DAY, "new_readings", F.col("old.all_phases").alias("old_kwh"), F.col("all_phases").alias("new_kwh"), F.coalesce("old.complete", F.lit(False)).alias("old_complete"), F.col("complete").alias("new_complete"))
    )
