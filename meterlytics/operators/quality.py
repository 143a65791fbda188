"""Data-quality checks run before reports: extent, daily counts, completeness, duplicates.

All per-day facts come from one aggregation keyed by ``(meter_id, day)``; Spark combines it
map-side, so a meter with many rows costs no more than many meters.  Day grids (every day
from a meter's first to its last) are filled in on the small daily table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlytics.functions.columns import MICROS_PER_MINUTE, MICROS_PER_SECOND, clean, day_of, time_of_day_micros
from meterlytics.operators.sequence import with_lags

# Rows per day expected from five-second logging, as the quality check states them.
LOW_ROWS_PER_DAY = 16000
HIGH_ROWS_PER_DAY = 17000

# End of the late window: the check looks for a row no later than 23:55:59.
LATE_END_MICROS = (23 * 3600 + 55 * 60 + 59) * MICROS_PER_SECOND


def check_minutes(minutes: int) -> int:
    if not 5 <= minutes <= 59:
        raise ValueError("minutes must be between 5 and 59")
    return minutes


def early_late_flags(ts: str = "ts", minutes: int = 10) -> tuple[Column, Column]:
    """Row-level predicates: time of day in ``[00:00, 00:m]`` and in ``[23:(60-m), 23:55:59]``."""
    check_minutes(minutes)
    tod = time_of_day_micros(ts)
    early = tod <= F.lit(minutes * MICROS_PER_MINUTE)
    late = (tod >= F.lit((24 * 60 - minutes) * MICROS_PER_MINUTE)) & (tod <= F.lit(LATE_END_MICROS))
    return early, late


def daily_facts(readings: DataFrame, minutes: int = 10, extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per meter and day with data: ``rows``, ``complete`` and any ``extra`` aggregates."""
    early, late = early_late_flags("ts", minutes)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        (F.bool_or(early) & F.bool_or(late)).alias("complete"),
    ]
    aggs += [c.alias(n) for n, c in (extra or {}).items()]
    return readings.groupBy("meter_id", day_of("ts").alias("day")).agg(*aggs)


def densify_days(daily: DataFrame, fill: dict[str, Column] | None = None) -> DataFrame:
    """``daily`` on the full day grid; missing days get NULL, or the ``fill`` values given.

    Each row also emits the empty days up to the meter's next day with data, found with
    ``lead`` over the small daily table: no second pass over the readings and no join.
    """
    return fill_gaps(daily, ["meter_id"], "day", F.expr("interval 1 day"), fill, is_date=True)


def fill_gaps(
    table: DataFrame, keys: list[str], position: str, step: Column, fill: dict[str, Column] | None = None, is_date: bool = False
) -> DataFrame:
    """Rows of ``table`` plus one row for every missing ``position`` (a date or timestamp
    advancing by ``step``) between consecutive rows of each key; other columns of the added
    rows are NULL, or the ``fill`` values given.

    The window runs over the aggregated table, whose rows per key are bounded by the time
    span divided by the step.
    """
    w = Window.partitionBy(*keys).orderBy(position)
    nxt = F.lead(position).over(w)
    last = F.coalesce(nxt - step, F.col(position))
    expanded = table.withColumn("_positions", F.sequence(F.col(position), last, step))
    rows = expanded.select("*", F.posexplode("_positions").alias("_k", "_at")).drop("_positions")
    values = [c for c in table.columns if c not in (*keys, position)]
    fill = fill or {}
    cols = [F.col(k) for k in keys] + [F.col("_at").alias(position)]
    for c in values:
        kept = F.when(F.col("_k") == 0, F.col(c))
        cols.append((F.coalesce(kept, fill[c]) if c in fill else kept).alias(c))
    out = rows.select(*cols)
    if is_date:
        out = out.withColumn(position, F.col(position).cast("date"))
    return out


def time_extent(readings: DataFrame) -> DataFrame:
    """First and last reading time and date per meter, and calendar days spanned (both ends)."""
    return (
        readings.groupBy("meter_id")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .withColumns({"first_day": day_of("first_ts"), "last_day": day_of("last_ts")})
        .withColumn("days", (F.datediff("last_day", "first_day") + 1).cast("int"))
    )


def daily_counts(readings: DataFrame) -> DataFrame:
    """Rows per meter and day, with 0 for empty days inside the meter's range."""
    daily = readings.groupBy("meter_id", day_of("ts").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    return densify_days(daily, {"rows": F.lit(0).cast("long")}).select("meter_id", "day", "rows")


def count_outlier_days(readings: DataFrame, low: int = LOW_ROWS_PER_DAY, high: int = HIGH_ROWS_PER_DAY) -> DataFrame:
    """Days with fewer than ``low`` or more than ``high`` rows (empty days count as 0)."""
    counts = daily_counts(readings)
    status = F.when(F.col("rows") < low, F.lit("low")).when(F.col("rows") > high, F.lit("high"))
    return counts.withColumn("status", status).filter(F.col("status").isNotNull())


def day_completeness(readings: DataFrame, minutes: int = 10) -> DataFrame:
    """Each meter-day is complete when it has a row just after midnight and one shortly
    before the end of the day; days without rows are incomplete."""
    daily = daily_facts(readings, minutes)
    return densify_days(daily, {"complete": F.lit(False)}).select("meter_id", "day", "complete")


def day_checks(readings: DataFrame, minutes: int = 10, low: int = LOW_ROWS_PER_DAY, high: int = HIGH_ROWS_PER_DAY) -> DataFrame:
    """What to look at before trusting a day: its rows, first and last time, whether it is
    complete, and whether it has too few or too many rows. Days without rows are included."""
    daily = daily_facts(readings, minutes, {"first_ts": F.min("ts"), "last_ts": F.max("ts")})
    days = densify_days(daily, {"rows": F.lit(0).cast("long"), "complete": F.lit(False)})
    status = F.when(F.col("rows") < low, "low").when(F.col("rows") > high, "high").otherwise("ok")
    return days.select("meter_id", "day", "rows", "first_ts", "last_ts", "complete", status.alias("count_status"))


def distinct_days(readings: DataFrame) -> DataFrame:
    """Calendar days on which each meter has at least one reading."""
    return readings.select("meter_id", day_of("ts").alias("day")).distinct()


def data_quality_checks(
    readings: DataFrame,
    minutes: int = 10,
    low: int = LOW_ROWS_PER_DAY,
    high: int = HIGH_ROWS_PER_DAY,
) -> DataFrame:
    """Per-meter summary: rows, days spanned, days with data, complete days, low and high days."""
    daily = daily_facts(readings, minutes)
    return quality_summary(daily, low, high)


def quality_summary(daily: DataFrame, low: int = LOW_ROWS_PER_DAY, high: int = HIGH_ROWS_PER_DAY) -> DataFrame:
    """The per-meter summary from a daily table with ``rows`` and ``complete``."""
    spans = daily.groupBy("meter_id").agg(
        F.sum("rows").alias("rows"),
        (F.datediff(F.max("day"), F.min("day")) + 1).cast("int").alias("days"),
        F.count(F.lit(1)).cast("int").alias("days_with_data"),
        F.count_if("complete").cast("int").alias("complete_days"),
        F.count_if(F.col("rows") < low).cast("int").alias("_low_with_data"),
        F.count_if(F.col("rows") > high).cast("int").alias("high_days"),
    )
    # Days without rows count as low days.
    empty = F.col("days") - F.col("days_with_data")
    low_days = (F.col("_low_with_data") + (empty if low > 0 else F.lit(0))).cast("int")
    return spans.select(
        "meter_id",
        F.col("rows").cast("long").alias("rows"),
        "days",
        "days_with_data",
        "complete_days",
        low_days.alias("low_days"),
        "high_days",
    )


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Per meter: rows, rows repeating an identical earlier row, and timestamps carried by two
    or more distinct rows.  NULL matches NULL and NaN matches NaN, as in Spark grouping."""
    cols = readings.columns
    # Hash by (meter_id, ts) once: both groupings below are clustered by it, and a
    # timestamp key spreads even a very large meter over all partitions.
    variants = (
        readings.repartition("meter_id", "ts")
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("meter_id", "ts")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("copies").alias("rows"))
    )
    return variants.groupBy("meter_id").agg(
        F.sum("rows").cast("long").alias("rows"),
        (F.sum("rows") - F.sum("variants")).cast("long").alias("repeated_rows"),
        F.count_if(F.col("variants") >= 2).cast("long").alias("conflicting_ts"),
    )


def counter_resets(readings: DataFrame, counter: str = "kWhSYS_imp") -> DataFrame:
    """Readings where a cumulative counter falls below the previous reading of the meter."""
    rows = readings.select("meter_id", "ts", clean(counter).alias("value")).filter(F.col("value").isNotNull())
    lagged = with_lags(rows, ["meter_id"], [F.col("ts"), F.col("value")], ["value"], 1)
    return lagged.filter(F.col("value") < F.col("value_lag1")).select(
        "meter_id",
        "ts",
        F.col("value_lag1").alias("previous_value"),
        "value",
        (F.col("value_lag1") - F.col("value")).alias("drop"),
    )
