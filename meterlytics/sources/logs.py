"""Raw text logs: one row per landed file (``path``, ``modified_at``, ``length``, ``content``).

Logs are ``;``-separated with a header line.  Device exports start ``SN;Date;Time``; logger
output has no ``SN`` and names the meter in its file name (``log_<meter>_<date>.csv``).
Headers differ between files, so each file is split against its own header: the header is
taken from the file's first line and zipped with every data line, all in column
expressions.  A file is exploded to lines inside one task, which bounds the work by file
size.  Files are dealt out to all tasks first, since one stored part may hold many of them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.functions.columns import basename, clean
from meterlytics.sources.xml import number

LOG_TIME_FORMAT = "d/M/yyyy H:m:s"
# Header columns that are not measures: identity, date and time, and the two status words.
NON_MEASURE_COLUMNS = ("SN", "Date", "Time", "ACTUAL_TARIFF_(EC)", "PRI_S(EC)_VALUE_(EC)")
# Header spelling of a measure that differs from its column name.
HEADER_TO_COLUMN = {"kWh SYS_exp": "kWhSYS_exp"}


#: What Spark's reader of whole files gives.
RAW_FILES = "path string, modificationTime timestamp, length bigint, content binary"


def from_raw_files(raw: DataFrame, folder: str) -> DataFrame:
    """Whole files as ``(path, modified_at, length, content)``, with ``path`` starting below ``folder``."""
    root = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", folder).rstrip("/")
    below = F.col("path").substr(F.locate(f"{root}/", "path") + len(root), F.length("path"))
    return raw.select(below.alias("path"), F.col("modificationTime").alias("modified_at"), "length", F.decode("content", "UTF-8").alias("content"))


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file in a folder and the folders below it. Names that start with ``_`` or ``.`` are left out."""
    return from_raw_files(spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder), folder)


def log_lines(log_files: DataFrame) -> DataFrame:
    """Every line of every file with its 1-based ``line_no``, fields and checks.

    Columns: ``path``, ``line_no``, ``line`` (without its line end), ``fields``, ``header``,
    ``ended`` (the line had a line end) and ``meter_from_name``.
    """
    text = F.regexp_replace(F.col("content"), "^\\uFEFF", "")
    lines = F.split(text, "\n", -1)
    header = F.transform(F.split(F.regexp_replace(lines[0], "\r$", ""), ";", -1), lambda x: F.trim(x))
    # Logs are small when stored and long when split, so a task that reads many of them would have most of the work.
    files = log_files.select("path", "content").repartition("path").select(
        "path",
        lines.alias("_lines"),
        F.size(lines).alias("_count"),
        header.alias("header"),
        F.nullif(F.regexp_extract(basename("path"), r"log_([^_]*)_", 1), F.lit("")).alias("meter_from_name"),
    )
    # The lines are counted before: each exploded row would carry all lines of its file otherwise.
    exploded = files.select("path", "header", "meter_from_name", "_count", F.posexplode("_lines").alias("_pos", "_raw"))
    lines = exploded.select(
        "path",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace(F.col("_raw"), "\r$", "").alias("line"),
        "header",
        (F.col("_pos") < F.col("_count") - 1).alias("ended"),
        "meter_from_name",
    )
    fields = F.transform(F.split("line", ";", -1), lambda x: F.trim(x))
    return lines.select("path", "line_no", "line", _once(fields=fields), "header", "ended", "meter_from_name")


def _once(**columns: Column) -> Column:
    """Columns that go through a generator, so filters and later columns read them and don't compute them again."""
    return F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))


def _field(name: str) -> Column:
    pos = F.array_position(F.col("header"), name)
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def _meter() -> Column:
    return F.when(F.array_contains(F.col("header"), "SN"), _field("SN")).otherwise(F.col("meter_from_name"))


def _line_ts() -> Column:
    return F.try_to_timestamp(F.concat_ws(" ", _field("Date"), _field("Time")), F.lit(LOG_TIME_FORMAT))


def line_reject_reason() -> Column:
    """Why a non-empty data line cannot be loaded, NULL when it can."""
    return (
        F.when(~F.col("ended"), F.lit("incomplete"))
        .when(F.size("fields") != F.size("header"), F.lit("field_count"))
        .when(_field("Date").isNull() | _field("Time").isNull() | F.col("ts").isNull(), F.lit("timestamp"))
    )


def _data_lines(log_files: DataFrame) -> DataFrame:
    """Non-empty lines below the header, with ``meter_id`` and ``ts``."""
    lines = log_lines(log_files).filter((F.col("line_no") > 1) & (F.col("line") != ""))
    return lines.select("*", _once(meter_id=_meter(), ts=_line_ts()))


def rejected_log_lines(log_files: DataFrame) -> DataFrame:
    """Quarantine list: each rejected data line with its reason."""
    return (
        _data_lines(log_files)
        .withColumn("reason", line_reject_reason())
        .filter(F.col("reason").isNotNull())
        .select("path", "line_no", "reason", "line")
    )


def _measure_name(h: Column) -> Column:
    out = h
    for src, dst in HEADER_TO_COLUMN.items():
        out = F.when(h == src, F.lit(dst)).otherwise(out)
    return out


def parse_log_files(log_files: DataFrame) -> DataFrame:
    """One row per accepted data line and measure column: meter, timestamp, numeric value.

    The value is NULL when the field is empty, ``nan`` or not a decimal number.
    """
    lines = _data_lines(log_files).filter(line_reject_reason().isNull())
    skip = F.array(*[F.lit(c) for c in NON_MEASURE_COLUMNS])
    pairs = F.filter(F.arrays_zip(F.col("header").alias("h"), F.col("fields").alias("f")), lambda p: ~F.array_contains(skip, p["h"]))
    return lines.select("path", "line_no", "meter_id", "ts", F.inline(pairs)).select("path", "line_no", "meter_id", "ts", _measure_name(F.col("h")).alias("measure"), number(F.col("f")).alias("value"))


def log_measures(log_files: DataFrame) -> list[str]:
    """Measure names in the files' header lines; bounded by the measure catalog."""
    first = F.regexp_replace(F.substring_index("content", "\n", 1), "^\\uFEFF|\r$", "")
    names = log_files.select(F.explode(F.split(first, ";", -1)).alias("h")).select(F.trim("h").alias("h")).distinct()
    found = names.filter((F.col("h") != "") & ~F.col("h").isin(*NON_MEASURE_COLUMNS)).select(_measure_name(F.col("h")).alias("m"))
    return sorted({r["m"] for r in found.collect()})


def log_readings(log_files: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Logs in the shape of readings: one row per accepted data line with ``path``, ``meter_id``,
    ``ts`` and a column per measure, NULL where the file's header lacks it."""
    lines = _data_lines(log_files).filter(line_reject_reason().isNull())
    lines = lines.select("path", "meter_id", "ts", _once(_names=F.transform("header", _measure_name), _numbers=F.transform("fields", number)))
    values = [F.try_element_at("_numbers", F.nullif(F.array_position("_names", m), F.lit(0)).cast("int")).alias(m) for m in measures]
    return lines.select("path", "meter_id", "ts", *values)


def as_readings(source: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``meter_id``, ``ts`` and the measures, from raw log files or from a stored readings table."""
    rows = log_readings(source, measures) if "content" in source.columns else source
    return rows.select("meter_id", "ts", *[clean(m).alias(m) for m in measures])
