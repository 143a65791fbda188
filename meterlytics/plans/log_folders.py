"""Whole jobs over folders of log files: loading them into a store, and writing a store as log files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.functions.columns import clean
from meterlytics.operators.formatting import csv_header, csv_line
from meterlytics.operators.select import measures_present, normalize_columns, with_units
from meterlytics.plans.ingest import ingest_new_log_files
from meterlytics.session import new_work_dir
from meterlytics.sources.logs import read_log_folder
from meterlytics.sources.text_files import write_text_files

ABSOLUTE = ("PF1", "PF2", "PF3", "PFSYS")
KILO = ("P1", "P2", "P3", "PSYS", "kWhSYS_imp")


def load_log_folder(
    spark: SparkSession, folder: str, store: str, ledger: str, out: str, absolute: Sequence[str] = ABSOLUTE, kilo: Sequence[str] = KILO
) -> DataFrame:
    """Load the log files below ``folder`` that the ledger lacks into a store of single-precision measures.

    The store has a column per measure, plus ``abs_<measure>`` and ``kilo_<measure>`` for the named ones. Returns what was
    loaded, one row per line and stored measure: path, line_no, meter_id, ts, measure and value. File lists
    and rejected lines go below ``out``. A second run loads nothing, and two new files of one name fail the job before it loads anything.
    """

    def single(rows: DataFrame) -> DataFrame:
        rows = normalize_columns(with_units(rows, absolute, kilo), float32=True)
        return rows.select([F.col(c).cast("float").alias(c) if kind == "double" else c for c, kind in rows.dtypes])

    rows, _ = ingest_new_log_files(spark, read_log_folder(spark, folder), store, ledger, f"{out}/file_lists", f"{out}/rejected_log_lines", convert=single)
    measure, value = F.col("measure"), F.col("value")
    entry = lambda name, number: F.struct(name.alias("measure"), number.cast("float").alias("value"))
    stored = F.array(
        entry(measure, value),
        F.when(measure.isin(*absolute), entry(F.concat(F.lit("abs_"), measure), F.abs(value))),
        F.when(measure.isin(*kilo), entry(F.concat(F.lit("kilo_"), measure), value / 1000.0)),
    )
    return rows.select("path", "line_no", "meter_id", "ts", F.inline(F.filter(stored, lambda s: s.isNotNull())))


def export_log_files(spark: SparkSession, readings: DataFrame, defs: DataFrame, folder: str) -> DataFrame:
    """Write ``readings`` as log files, one per meter and day, which ``load_log_folder`` reads.

    Files are named ``log_<meter_id>_<day>.csv``. Their header names every catalog measure that ``readings`` has. Lines are
    in time order. Returns the lines of the written files: ``file``, ``line_no`` from 1 and ``line``.
    """
    present = [(r["api_no"], r["csv_code"], r["column"]) for r in measures_present(readings, defs, with_column=True).collect()]
    codes, columns = [c for _, c, _ in sorted(present)], [c for _, _, c in sorted(present)]
    name = F.concat(F.lit("log_"), "meter_id", F.lit("_"), F.date_format("ts", "yyyy-MM-dd"), F.lit(".csv"))
    lines = readings.select(name.alias("file"), "ts", csv_line(F.col("ts"), [clean(c) for c in columns]).alias("line"))
    written = new_work_dir(spark, "written")
    write_text_files(lines, folder, csv_header(codes)).write.parquet(written)
    files = read_log_folder(spark, folder).withColumn("file", F.substring("path", 2, 1 << 30)).join(spark.read.parquet(written), "file", "left_semi")
    text = F.split(F.regexp_replace("content", "\n$", ""), "\n", -1)
    return files.select("file", F.posexplode(text).alias("_at", "line")).select("file", (F.col("_at") + 1).cast("long").alias("line_no"), "line")
