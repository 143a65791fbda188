"""The present state of each meter, from everything that was captured of it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlytics.functions.columns import clean
from meterlytics.operators.alarms import ALARM_POSITIONS, coil_reads
from meterlytics.operators.decode import decode_device_info, decode_float_registers, decode_int_registers
from meterlytics.operators.energy import SYSTEM_IMPORT
from meterlytics.sources.xml import snapshot_measures


def fleet_status(readings: DataFrame, register_frames: DataFrame, coil_frames: DataFrame, payloads: DataFrame, defs: DataFrame) -> DataFrame:
    """One row per meter: last contact, firmware, alarms that are on, and the import counter in kWh.

    Each is the latest that any source has; NULL if none has it. ``alarms`` joins the codes of the latest alarm read by
    commas and is empty if none is on. Of several counters at one time the largest counts.
    """
    codes = F.concat_ws(",", *[F.when(F.col(f"b{p}"), F.lit(code)) for p, code in sorted(ALARM_POSITIONS.items())])
    decoded = [decode_int_registers(register_frames, defs), decode_float_registers(register_frames, defs), snapshot_measures(payloads, defs)]
    sources = [
        readings.select("meter_id", "ts", clean(SYSTEM_IMPORT).alias("import")),
        *[d.select("meter_id", "ts", F.when(F.col("csv_code") == SYSTEM_IMPORT, clean("value")).alias("import")) for d in decoded],
        decode_device_info(register_frames).select("meter_id", "ts", "firmware"),
        coil_reads(coil_frames).select("meter_id", "ts", codes.alias("alarms")),
    ]
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    latest = {c: F.max(F.when(F.col(c).isNotNull(), F.struct("ts", c)))[c] for c in ("firmware", "alarms", "import")}
    return found.groupBy("meter_id").agg(
        F.max("ts").alias("last_seen"), latest["firmware"].alias("firmware"), latest["alarms"].alias("alarms"), (latest["import"] / 1000.0).alias("import_kwh")
    )
