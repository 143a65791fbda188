"""Alarm bits of coil reads, alarm counts and episodes, and alarms derived from readings.

A coil read is 40 bits; 26 positions are named alarm flags and 14 are reserved.  Decoding
is a fixed generator over each frame (no join), so it runs inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlytics.functions.columns import clean, day_of
from meterlytics.operators.sequence import CHUNK, COUNT, IDX, RANK, WIDTH, attach_index, chunk_offsets, chunked

COIL_BITS = 40

# Alarm flag names by bit position (O over, U under, V voltage, I current, F frequency,
# COM communication in progress); positions not listed are reserved.
ALARM_POSITIONS = {
    0: "OV∑", 1: "OV1", 2: "OV2", 3: "OV3", 4: "UV∑", 5: "UV1", 6: "UV2", 7: "UV3",
    8: "OV12", 9: "OV23", 10: "OV31", 11: "UV12", 12: "UV23", 13: "UV31",
    15: "COM",
    16: "UI3", 17: "UIN",
    24: "OI∑", 25: "OI1", 26: "OI2", 27: "OI3", 28: "OIN", 29: "UI∑", 30: "UI1", 31: "UI2",
    32: "F",
}


def valid_coil_frame() -> Column:
    return (F.col("function_code") < 128) & (F.size("bits") == COIL_BITS)


def coil_reject_reason() -> Column:
    """Why an alarm read can't be used, NULL when it can."""
    return F.when(F.col("function_code") >= 128, F.lit("exception")).when(F.size("bits") != COIL_BITS, F.lit("bit_count"))


def decode_alarm_bits(coil_frames: DataFrame) -> DataFrame:
    """One row per valid frame and named position: ``position``, ``code``, ``is_on``."""
    flags = F.array(
        *[
            F.struct(F.lit(p).alias("position"), F.lit(code).alias("code"), F.col("bits")[p].alias("is_on"))
            for p, code in ALARM_POSITIONS.items()
        ]
    )
    return coil_frames.filter(valid_coil_frame()).select("meter_id", "ts", F.inline(flags))


def active_alarms(coil_frames: DataFrame) -> DataFrame:
    """Alarms that are on in each valid read, the communication flag included."""
    return decode_alarm_bits(coil_frames).filter("is_on").select("meter_id", "ts", "position", "code")


def coil_reads(coil_frames: DataFrame) -> DataFrame:
    """Valid frames merged per ``(meter_id, ts)``: a bit is on if on in any of them.

    Wide: one boolean column per named position.
    """
    return (
        coil_frames.filter(valid_coil_frame())
        .groupBy("meter_id", "ts")
        .agg(*[F.bool_or(F.col("bits")[p]).alias(f"b{p}") for p in ALARM_POSITIONS])
    )


def alarm_counts_daily(coil_frames: DataFrame) -> DataFrame:
    """Per meter, day and alarm with at least one read on: the day's reads and those on."""
    reads = coil_reads(coil_frames)
    daily = reads.groupBy("meter_id", day_of("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("reads"),
        *[F.count_if(F.col(f"b{p}")).alias(f"n{p}") for p in ALARM_POSITIONS],
    )
    per_code = F.array(
        *[F.struct(F.lit(code).alias("code"), F.col(f"n{p}").alias("reads_on")) for p, code in ALARM_POSITIONS.items()]
    )
    return (
        daily.select("meter_id", "day", "reads", F.inline(per_code))
        .filter(F.col("reads_on") > 0)
        .select("meter_id", "day", "code", "reads", "reads_on")
    )


def with_index(df: DataFrame, keys: list[str], order: list[Column], keep_width: bool = False) -> DataFrame:
    """Add ``_idx``, the row's 0-based position in its key's whole series."""
    d = chunked(df, keys, order, keep_width=keep_width)
    out = attach_index(d, chunk_offsets(d, keys), keys).drop(CHUNK, RANK, COUNT)
    return out if keep_width else out.drop(WIDTH)


def runs(df: DataFrame, keys: list[str], value: str, order: list[Column]) -> DataFrame:
    """Label maximal runs of equal ``value`` in each key's order with ``_run``.

    Classic gaps and islands: a row's position in its key's series minus its position among
    the key's rows with the same value is constant along a run.  Both positions come from
    chunked windows, so no key is ever gathered into one task.
    """
    a = with_index(df, keys, order, keep_width=True).withColumnRenamed(IDX, "_pos")
    b = with_index(a, [*keys, value], order).withColumnRenamed(IDX, "_pos_v")
    return b.withColumn("_run", F.col("_pos") - F.col("_pos_v")).drop("_pos", "_pos_v")


def alarm_episodes(coil_frames: DataFrame) -> DataFrame:
    """Episodes per meter and alarm: maximal runs of consecutive valid reads with the bit on."""
    # A run's reads follow each other among all reads of the meter and among those with the bit on, so
    # both positions differ by the same number. Only bits that are on become rows.
    reads = with_index(coil_reads(coil_frames), ["meter_id"], [F.col("ts")], keep_width=True).withColumnRenamed(IDX, "_pos")
    codes = F.array(*[F.when(F.col(f"b{p}"), F.lit(code)) for p, code in ALARM_POSITIONS.items()])
    on = reads.select("meter_id", "ts", "_pos", WIDTH, F.explode(F.array_compact(codes)).alias("code"))
    return (
        with_index(on, ["meter_id", "code"], [F.col("ts")])
        .groupBy("meter_id", "code", (F.col("_pos") - F.col(IDX)).alias("_run"))
        .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("reads"))
        .drop("_run")
    )


def threshold_alarms(
    readings: DataFrame, v_nom: float = 230.0, i_start: float = 0.02, i_full: float = 80.0
) -> DataFrame:
    """Alarms derived from readings by fixed limits: phase and line voltage within 20 % of
    nominal, current between start and full scale, frequency within 45-65 Hz (strict)."""
    line_nom = math.sqrt(3.0) * v_nom
    checks = []
    for i in ("1", "2", "3"):
        v = clean(f"V{i}N")
        checks += [(f"OV{i}", v, v > 1.2 * v_nom), (f"UV{i}", v, v < 0.8 * v_nom)]
        a = clean(f"A{i}")
        checks += [(f"OI{i}", a, F.abs(a) > i_full), (f"UI{i}", a, F.abs(a) < i_start)]
    for ij in ("12", "23", "31"):
        v = clean(f"V{ij}")
        checks += [(f"OV{ij}", v, v > 1.2 * line_nom), (f"UV{ij}", v, v < 0.8 * line_nom)]
    f = clean("F")
    checks.append(("F", f, (f < 45.0) | (f > 65.0)))
    structs = F.array(
        *[F.struct(F.lit(code).alias("code"), val.alias("value"), F.coalesce(cond, F.lit(False)).alias("_hit")) for code, val, cond in checks]
    )
    return readings.select(
        "meter_id", "ts", F.inline(F.filter(structs, lambda s: s["_hit"]))
    ).drop("_hit")
