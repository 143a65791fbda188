"""Render readings as log text lines, the two styles the logger writes.

``csv``: ``dd/MM/yyyy;HH:mm:ss;v1;v2...`` with catalog ``csv_code`` headers; a missing value is
an empty field.  ``plain``: ``yyyy-MM-ddTHH:mm:ss v1 v2...`` with catalog aliases (``code``) as
headers; a missing value is written ``nan``.  Values have exactly three decimals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlytics.functions.columns import clean, fixed3

LOG_MEASURES = ("P1", "P2", "P3")


def csv_line(ts: Column, values: Sequence[Column]) -> Column:
    fields = [F.coalesce(fixed3(v), F.lit("")) for v in values]
    return F.concat_ws(";", F.date_format(ts, "dd/MM/yyyy"), F.date_format(ts, "HH:mm:ss"), *fields)


def plain_line(ts: Column, values: Sequence[Column]) -> Column:
    fields = [F.coalesce(fixed3(v), F.lit("nan")) for v in values]
    return F.concat_ws(" ", F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), *fields)


def format_log_lines(readings: DataFrame, measures: Sequence[str] = LOG_MEASURES) -> DataFrame:
    """One ``csv``-style line per reading."""
    return readings.select("meter_id", "ts", csv_line(F.col("ts"), [clean(m) for m in measures]).alias("line"))


def format_plain_log_lines(readings: DataFrame, measures: Sequence[str] = LOG_MEASURES) -> DataFrame:
    """One ``plain``-style line per reading."""
    return readings.select("meter_id", "ts", plain_line(F.col("ts"), [clean(m) for m in measures]).alias("line"))


def csv_header(measures: Sequence[str] = LOG_MEASURES) -> str:
    return ";".join(["Date", "Time", *measures])
