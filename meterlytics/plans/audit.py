"""Comparing landed log files with the readings store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlytics.functions.columns import basename
from meterlytics.sources.logs import log_readings


def audit_logs(log_files: DataFrame, ledger: DataFrame, readings: DataFrame) -> DataFrame:
    """Per landed file: ``recorded`` in the ledger, accepted ``lines``, and those ``missing`` from or in ``surplus`` in ``readings``.

    Lines and readings are matched by meter and time and counted, not compared by value. Each file is judged by itself.
    """
    key = ["meter_id", "ts"]
    lines = log_readings(log_files, []).groupBy("path", *key).agg(F.count(F.lit(1)).alias("n"))
    # Only readings of a time that some file has are counted.
    stored = readings.select(*key).join(lines.select(*key).distinct(), key, "left_semi").groupBy(*key).agg(F.count(F.lit(1)).alias("m"))
    gap = F.col("n") - F.coalesce("m", F.lit(0))
    per_file = lines.join(stored, key, "left").groupBy("path").agg(F.sum("n").alias("lines"), F.sum(F.greatest(gap, F.lit(0))).alias("missing"), F.sum(F.greatest(-gap, F.lit(0))).alias("surplus"))
    known = ledger.select("basename").distinct().withColumn("_known", F.lit(True))
    files = log_files.select("path", basename("path").alias("basename")).join(known, "basename", "left").join(per_file, "path", "left")
    return files.select("path", F.coalesce("_known", F.lit(False)).alias("recorded"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines", "missing", "surplus")])
