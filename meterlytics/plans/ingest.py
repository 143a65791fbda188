"""Loading raw text logs into the readings store, once per file.

**Store layout.**  Rows are Parquet partitioned by ``day``, with the columns ``source_file`` (the
log's basename) and ``run`` (a fresh id per load attempt).  The ledger (``dt``, ``path``,
``basename``, plus the ``run`` that loaded the file) is the commit record: a file's rows
count only when the ledger names their run.  A load that dies after writing rows but before
its ledger entry leaves an uncommitted run that readers ignore, and the retry writes a new
run; nothing is ever deleted or overwritten, and a rerun finds every file recorded and
loads nothing.  One writer per store is assumed.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlytics.functions.columns import basename, day_of
from meterlytics.sources.logs import log_measures, log_readings, parse_log_files, rejected_log_lines

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("basename", T.StringType()),
        T.StructField("run", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


EMPTY_STORE = "meter_id string, ts timestamp, source_file string, run string, day date"


def _missing(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ingest ledger; a ledger that does not exist yet reads as empty.  Entries without a
    ``run`` were recorded by earlier loads into other stores."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except Exception as err:
        if _missing(err):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        raise


def seed_ledger(spark: SparkSession, entries: DataFrame, ledger: str) -> None:
    """Append existing ``(dt, path, basename)`` entries to a ledger, e.g. files loaded before."""
    entries.select(
        "dt", "path", "basename", F.lit(None).cast("string").alias("run"), F.lit(None).cast("long").alias("batch_id")
    ).write.mode("append").parquet(ledger)


def read_store(spark: SparkSession, store: str, ledger: str) -> DataFrame:
    """Committed store rows: those whose ``(source_file, run)`` the ledger records."""
    try:
        # Files differ in their measures; the store has them all.
        rows = spark.read.option("mergeSchema", True).parquet(store)
    except Exception as err:
        if _missing(err):
            return spark.createDataFrame([], EMPTY_STORE)
        raise
    committed = read_ledger(spark, ledger).filter(F.col("run").isNotNull()).select(
        F.col("basename").alias("source_file"), "run"
    ).distinct()
    return rows.join(committed, ["source_file", "run"], "left_semi")


def unseen_files(log_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landed files whose basename the ledger has not recorded (exact, case-sensitive)."""
    known = ledger.select("basename").distinct()
    files = log_files.select("path", basename("path").alias("basename"))
    return files.join(known, "basename", "left_anti").select("path", "basename")


def _append_by_day(rows: DataFrame, store: str, *outer: str) -> None:
    """Append rows to day folders; a day's rows share a few files, however many logs they are from."""
    rows.withColumn("day", day_of("ts")).hint("rebalance", "day").write.mode("append").partitionBy(*outer, "day").parquet(store)


def _generations(spark: SparkSession, store: str) -> list[int]:
    """Generations written in full; their record lies beside the store."""
    try:
        rows = spark.read.parquet(f"{store}.generations").distinct().collect()
    except Exception as err:
        if _missing(err):
            return []
        raise
    return sorted(r["generation"] for r in rows)


def read_generation(spark: SparkSession, store: str) -> DataFrame:
    """Rows of a converted store: its newest generation."""
    found = _generations(spark, store)
    try:
        rows = spark.read.option("mergeSchema", True).parquet(store)
    except Exception as err:
        if _missing(err):
            return spark.createDataFrame([], "meter_id string, ts timestamp, day date")
        raise
    return rows.filter(F.col("generation") == (found[-1] if found else -1)).drop("generation")


def convert_logs_to_store(
    spark: SparkSession, log_files: DataFrame, store: str, mode: str = "append", quarantine: str | None = None
) -> DataFrame:
    """Convert every given log file into a store partitioned by day, replacing the store's
    content or appending to it.

    The store is kept in generations: ``replace`` starts a new one, ``append`` adds to the
    newest, and ``read_generation`` reads the newest, so earlier content is discarded
    without deleting files, even if the new logs hold no accepted line. A generation counts once it
    is written in full.  No ledger and no deduplication: converting the same files twice
    in append mode stores their rows twice.  Returns the parsed rows; rejected lines go to
    ``quarantine`` if given.
    """
    if mode not in ("append", "replace"):
        raise ValueError("mode must be 'append' or 'replace'")
    measures = log_measures(log_files)
    existing = _generations(spark, store)
    generation = time.time_ns() if mode == "replace" or not existing else existing[-1]
    if measures:
        rows = log_readings(log_files, measures).drop("path").withColumn("generation", F.lit(generation).cast("long"))
        _append_by_day(rows, store, "generation")
    if generation not in existing:
        spark.range(1).select(F.lit(generation).cast("long").alias("generation")).write.mode("append").parquet(f"{store}.generations")
    if quarantine:
        rejected_log_lines(log_files).write.mode("append").parquet(quarantine)
    return parse_log_files(log_files)


def load_files(
    spark: SparkSession,
    log_files: DataFrame,
    taken: DataFrame,
    store: str,
    ledger: str,
    quarantine: str | None = None,
    batch_id: int | None = None,
    now: dt.datetime | None = None,
    convert: Callable[[DataFrame], DataFrame] | None = None,
) -> str:
    """Write the rows of the ``taken`` files (``path``, ``basename``) as a new run, then
    commit the run by appending one ledger entry per file.  Returns the run id.

    ``convert`` may change the measures of the rows, which have a column each, before they are stored."""
    run = uuid.uuid4().hex
    files = log_files.join(taken.select("path"), "path", "left_semi")
    measures = log_measures(files)
    if measures:
        rows = log_readings(files, measures)
        rows = (convert(rows) if convert else rows).withColumns({"source_file": basename("path"), "run": F.lit(run)})
        _append_by_day(rows.drop("path"), store)
    if quarantine:
        rejected_log_lines(files).withColumn("run", F.lit(run)).write.mode("append").parquet(quarantine)
    stamp = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    entries = taken.select(
        F.lit(stamp).cast("timestamp").alias("dt"),
        "path",
        "basename",
        F.lit(run).alias("run"),
        F.lit(batch_id).cast("long").alias("batch_id"),
    )
    entries.write.mode("append").parquet(ledger)
    return run


def ingest_new_log_files(
    spark: SparkSession,
    log_files: DataFrame,
    store: str,
    ledger: str,
    manifests: str,
    quarantine: str | None = None,
    now: dt.datetime | None = None,
    convert: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Load files whose basename the ledger lacks and record them.

    Returns ``(rows, entries)``: the parsed rows of the files this run loaded and the ledger
    entries it appended.  Two new files with one basename fail the run before anything is
    written.  ``manifests`` keeps the file set of each run. ``convert`` is as in ``load_files``.
    """
    new = unseen_files(log_files, read_ledger(spark, ledger))
    manifest_path = f"{manifests.rstrip('/')}/{uuid.uuid4().hex}"
    # Fix this run's file set before the ledger changes: a lazy plan would be evaluated
    # again against the updated ledger and find nothing new.
    new.write.parquet(manifest_path)
    manifest = spark.read.parquet(manifest_path)
    clash = manifest.groupBy("basename").count().filter(F.col("count") > 1).limit(1).collect()
    if clash:
        raise ValueError(f"two new files share the basename {clash[0]['basename']!r}; nothing loaded")
    run = load_files(spark, log_files, manifest, store, ledger, quarantine, now=now, convert=convert)
    rows = parse_log_files(log_files.join(manifest.select("path"), "path", "left_semi"))
    entries = read_ledger(spark, ledger).filter(F.col("run") == run).select("dt", "path", "basename")
    return rows, entries
