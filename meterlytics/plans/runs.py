"""Whole jobs that write their tables: merged readings, monthly statements, daily load and report.

Each writes into a new folder, by default below the session's shared work folder, and returns the
written result read back, so using it doesn't run the job again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.operators.alarms import coil_reject_reason
from meterlytics.operators.decode import frame_reject_reason
from meterlytics.operators.statement import monthly_energy
from meterlytics.operators.status import fleet_status as present_state
from meterlytics.plans.audit import audit_logs
from meterlytics.plans.ingest import ingest_new_log_files, read_store
from meterlytics.plans.reports import run_reports
from meterlytics.session import new_work_dir
from meterlytics.sources.logs import as_readings, rejected_log_lines
from meterlytics.sources.tables import COIL_FRAMES, INGEST_LEDGER, LOG_FILES, REGISTER_FRAMES, XML_SNAPSHOTS, measure_columns, read_measure_defs, read_readings, read_table
from meterlytics.sources.xml import parsed, reject_reason


def merged_readings(readings: DataFrame, log_files: DataFrame) -> DataFrame:
    """Every different row of the stored readings and the raw logs once, in the readings' columns.

    NaN is NULL and -0.0 is 0.0. Rows of one meter and time that differ in any value all stay.
    """
    measures = measure_columns(readings)
    both = as_readings(readings, measures).unionByName(as_readings(log_files, measures))
    return both.select("meter_id", "ts", *[F.when(F.col(m) == 0, 0.0).otherwise(F.col(m)).alias(m) for m in measures]).distinct()


def merge_logs_into_readings(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write stored readings and all raw logs as one table without repeated rows (``readings``), and
    the log lines that can't be read with their reason (``rejected_log_lines``)."""
    out = out or new_work_dir(spark, "merged")
    log_files = read_table(spark, tables_dir, LOG_FILES)
    rejected_log_lines(log_files).write.parquet(f"{out}/rejected_log_lines")
    merged_readings(read_readings(spark, tables_dir), log_files).write.parquet(f"{out}/readings")
    return spark.read.parquet(f"{out}/readings")


def monthly_energy_statement(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write each meter's monthly energy (``statement``), and the invalid register frames with their
    reason (``rejected_frames``)."""
    out = out or new_work_dir(spark, "statement")
    frames = read_table(spark, tables_dir, REGISTER_FRAMES)
    rejected = frames.withColumn("reject_reason", frame_reject_reason()).filter(F.col("reject_reason").isNotNull())
    rejected.write.parquet(f"{out}/rejected_frames")
    monthly_energy(frames, read_measure_defs(spark, tables_dir)).write.parquet(f"{out}/statement")
    return spark.read.parquet(f"{out}/statement")


def daily_ingest_and_report(
    spark: SparkSession, readings: DataFrame, log_files: DataFrame, store: str, ledger: str, out: str
) -> DataFrame:
    """Load the log files that the ledger lacks into ``store``, then check and report energy per day
    over the earlier ``readings`` and all that the store holds.

    Rejected lines, file lists and reports go below ``out``. A rerun loads nothing and reports the
    same; two new files of one name fail the job before it loads or reports anything.
    """
    ingest_new_log_files(spark, log_files, store, ledger, f"{out}/file_lists", f"{out}/rejected_log_lines")
    loaded = read_store(spark, store, ledger).drop("source_file", "run", "day")
    whole = readings.unionByName(loaded, allowMissingColumns=True)
    written = {r["report"]: r["path"] for r in run_reports(spark, whole, f"{out}/reports", ["energy_per_day"]).collect()}
    return spark.read.parquet(written["energy_per_day"])


def fleet_status(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the present state of every meter (``status``), and the invalid register frames, alarm reads and
    XML documents with their reason (``rejected_frames``, ``rejected_alarm_reads``, ``rejected_documents``)."""
    out = out or new_work_dir(spark, "status")
    frames, coils, payloads = (read_table(spark, tables_dir, name) for name in (REGISTER_FRAMES, COIL_FRAMES, XML_SNAPSHOTS))
    checked = {
        "rejected_frames": frames.withColumn("reject_reason", frame_reject_reason()),
        "rejected_alarm_reads": coils.withColumn("reject_reason", coil_reject_reason()),
        "rejected_documents": parsed(payloads).withColumn("reject_reason", reject_reason()).drop("doc"),
    }
    for name, rows in checked.items():
        rows.filter("reject_reason is not null").write.parquet(f"{out}/{name}")
    present_state(read_readings(spark, tables_dir), frames, coils, payloads, read_measure_defs(spark, tables_dir)).write.parquet(f"{out}/status")
    return spark.read.parquet(f"{out}/status")


def audit_loaded_logs(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write for every landed log file whether the ledger has it, and how many of its lines the stored
    readings lack (``missing``) or have too often (``surplus``)."""
    out = out or new_work_dir(spark, "audit")
    logs, ledger = (read_table(spark, tables_dir, name) for name in (LOG_FILES, INGEST_LEDGER))
    audit_logs(logs, ledger, read_readings(spark, tables_dir)).write.parquet(f"{out}/audit")
    return spark.read.parquet(f"{out}/audit")
