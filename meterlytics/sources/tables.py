"""Readers for the stored tables of a meter fleet.

A *tables folder* holds one Parquet dataset per table (``readings.parquet``,
``measure_defs.parquet`` ...).  Readers return lazy DataFrames; filters and projections
applied later reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlytics.session import use_wall_clock

READINGS = "readings"
STEADY_READINGS = "steady_readings"
LOG_FILES = "log_files"
INGEST_LEDGER = "ingest_ledger"
REGISTER_FRAMES = "register_frames"
COIL_FRAMES = "coil_frames"
XML_SNAPSHOTS = "xml_snapshots"
MEASURE_DEFS = "measure_defs"

KEY_COLUMNS = ("meter_id", "ts")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_wall_clock(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def read_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide readings: ``meter_id``, ``ts`` and one double column per measure ``csv_code``."""
    return read_table(spark, tables_dir, READINGS)


def read_measure_defs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device's measure catalog, 167 rows; small and fixed, so safe to broadcast."""
    return read_table(spark, tables_dir, MEASURE_DEFS)


def measure_columns(readings: DataFrame) -> list[str]:
    """Measure columns of a readings frame, in stored order."""
    return [c for c in readings.columns if c not in KEY_COLUMNS and c != "day"]
