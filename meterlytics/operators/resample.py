"""Tumbling-bin statistics, dense bin grids, day profiles and smoothing.

Bins are ``[start, start + width)`` aligned to midnight and labelled by their start; widths
must divide a day.  Aggregates are computed wide (one pass over the readings, all measures
at once) and only the small binned result is reshaped or joined to a dense grid.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlytics.functions.columns import (
    MICROS_PER_DAY,
    bin_start,
    clean,
    day_bin_micros,
    day_of,
    time_of_day_micros,
)
from meterlytics.operators.distributions import value_order
from meterlytics.operators.quality import fill_gaps
from meterlytics.operators.select import resolve_range, slice_time
from meterlytics.operators.sequence import with_lags, with_trailing_mean
from meterlytics.sources.tables import measure_columns

POWER_MEASURES = ("P1", "P2", "P3", "PSYS")

# Measure presets of the dashboard, by name.
PRESETS = {
    "power": ("P1", "P2", "P3"),
    "energy": ("kWhSYS_BIL",),
    "frequency": ("F",),
    "voltages": ("V1N", "V2N", "V3N"),
}


def _interval(width_us: int):
    return F.expr(f"make_dt_interval(0, 0, 0, {width_us / 1_000_000:.6f})")


def bin_sequence(first: str, last: str, width_us: int):
    """Every bin start from ``first`` to ``last`` inclusive."""
    return F.sequence(F.col(first), F.col(last), _interval(width_us))


def dense_bins(binned: DataFrame, keys: Sequence[str], width_us: int, ranges: DataFrame | None = None) -> DataFrame:
    """``binned`` on every bin from each key's first to its last bin (or the given ranges)."""
    keys = list(keys)
    if ranges is None:
        # Gaps between a key's bins are filled in on the binned table itself.
        return fill_gaps(binned, keys, "bin_start", _interval(width_us))
    grid = ranges.select(*keys, F.explode(bin_sequence("_first", "_last", width_us)).alias("bin_start"))
    return grid.join(binned, [*keys, "bin_start"], "left")


def resample(readings: DataFrame, measure: str = "PSYS", width: str = "15 minutes") -> DataFrame:
    """Per meter and bin: count, min, max, median, mean, sum, sample variance, open, close;
    every bin from the first to the last holding a value, empty bins with count 0."""
    w = day_bin_micros(width)
    vals = readings.select("meter_id", "ts", clean(measure).alias("_v")).filter(F.col("_v").isNotNull())
    order = F.struct("ts", "_v")
    binned = vals.groupBy("meter_id", bin_start("ts", w).alias("bin_start")).agg(
        F.count(F.lit(1)).alias("count"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
        F.median("_v").alias("median"),
        F.avg("_v").alias("mean"),
        F.sum("_v").alias("sum"),
        F.var_samp("_v").alias("var"),
        F.min_by("_v", order).alias("open"),
        F.max_by("_v", order).alias("close"),
    )
    out = dense_bins(binned, ["meter_id"], w).withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long"))
    return out.select("meter_id", "bin_start", "count", "min", "max", "median", "mean", "sum", "var", "open", "close")


def dense_hourly_mean(readings: DataFrame, measure: str = "PSYS", width: str = "1 hour") -> DataFrame:
    """Mean per bin on whole days from each meter's first to its last reading day."""
    w = day_bin_micros(width)
    base = readings.select("meter_id", "ts", clean(measure).alias("_v"))
    binned = base.groupBy("meter_id", bin_start("ts", w).alias("bin_start")).agg(
        F.count("_v").alias("values"), F.avg("_v").alias("mean")
    )
    ranges = binned.groupBy("meter_id").agg(
        F.date_trunc("day", F.min("bin_start")).alias("_first"),
        (F.date_trunc("day", F.max("bin_start")) + _interval(MICROS_PER_DAY - w)).alias("_last"),
    )
    out = dense_bins(binned, ["meter_id"], w, ranges)
    return out.select("meter_id", "bin_start", F.coalesce(F.col("values"), F.lit(0)).cast("long").alias("values"), "mean")


def _wide_bin_stats(readings: DataFrame, measures: Sequence[str], w: int, stats: dict) -> DataFrame:
    aggs = []
    for m in measures:
        for name, fn in stats.items():
            aggs.append(fn(clean(m)).alias(f"{m}__{name}"))
    return readings.groupBy("meter_id", bin_start("ts", w).alias("bin_start")).agg(*aggs)


def _to_long(wide: DataFrame, keys: Sequence[str], measures: Sequence[str], stats: Sequence[str]) -> DataFrame:
    """Reshape ``<measure>__<stat>`` columns to one row per measure."""
    structs = [
        F.struct(F.lit(m).alias("measure"), *[F.col(f"{m}__{s}").alias(s) for s in stats]) for m in measures
    ]
    return wide.select(*keys, F.inline(F.array(*structs)))


def power_band(readings: DataFrame, measures: Sequence[str] = POWER_MEASURES, width: str = "5 minutes") -> DataFrame:
    """Per meter, measure and bin: min, mean and max, every bin between the measure's first
    and last value."""
    w = day_bin_micros(width)
    stats = {"n": F.count, "min": F.min, "mean": F.avg, "max": F.max}
    wide = _wide_bin_stats(readings, measures, w, stats)
    long = _to_long(wide, ["meter_id", "bin_start"], measures, list(stats)).filter(F.col("n") > 0).drop("n")
    out = dense_bins(long, ["meter_id", "measure"], w)
    return out.select("meter_id", "measure", "bin_start", "min", "mean", "max")


def dashboard_series(
    readings: DataFrame,
    preset: str = "power",
    range_name: str = "yesterday",
    today: str | dt.date | None = None,
    width: str = "2 minutes",
) -> DataFrame:
    """A measure preset over a relative date range, as bin means; every bin from the first to
    the last bin in range that holds a value, per meter and measure."""
    measures = PRESETS[preset]
    start, end = resolve_range(range_name, today if today is not None else dt.date.today())
    w = day_bin_micros(width)
    sliced = slice_time(readings, start, end)
    stats = {"n": F.count, "mean": F.avg}
    wide = _wide_bin_stats(sliced, measures, w, stats)
    long = _to_long(wide, ["meter_id", "bin_start"], measures, list(stats)).filter(F.col("n") > 0).drop("n")
    out = dense_bins(long, ["meter_id", "measure"], w)
    return out.select("meter_id", "measure", "bin_start", "mean")


def stacked_power(readings: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Bin means of P3, P1 and P2 stacked in that order, a missing mean counting as 0."""
    w = day_bin_micros(width)
    binned = readings.groupBy("meter_id", bin_start("ts", w).alias("bin_start")).agg(
        *[F.coalesce(F.avg(clean(m)), F.lit(0.0)).alias(m) for m in ("P3", "P1", "P2")]
    )
    return binned.select(
        "meter_id",
        "bin_start",
        F.col("P3").alias("p3"),
        (F.col("P3") + F.col("P1")).alias("p3_p1"),
        (F.col("P3") + F.col("P1") + F.col("P2")).alias("p3_p1_p2"),
    )


def day_profile(readings: DataFrame, measures: Sequence[str] = POWER_MEASURES, slot_seconds: int = 120) -> DataFrame:
    """Mean power per slot of the day for every day, slot and measure of each meter's range,
    with its log10 (NULL unless the mean is above 0)."""
    slot_us = slot_seconds * 1_000_000
    if MICROS_PER_DAY % slot_us:
        raise ValueError("slot must divide a day")
    slots = MICROS_PER_DAY // slot_us
    slot = F.floor(time_of_day_micros("ts") / F.lit(slot_us)).cast("int")
    stats = {"mean": F.avg}
    wide = readings.groupBy("meter_id", day_of("ts").alias("day"), slot.alias("slot")).agg(
        *[F.avg(clean(m)).alias(f"{m}__mean") for m in measures]
    )
    long = _to_long(wide, ["meter_id", "day", "slot"], measures, list(stats))
    days = (
        wide.groupBy("meter_id")
        .agg(F.min("day").alias("_a"), F.max("day").alias("_b"))
        .select("meter_id", F.explode(F.sequence("_a", "_b")).alias("day"))
    )
    grid = days.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"),
    ).select("*", F.explode(F.array(*[F.lit(m) for m in measures])).alias("measure"))
    out = grid.join(long, ["meter_id", "day", "slot", "measure"], "left")
    return out.select(
        "meter_id", "day", "slot", "measure", "mean",
        F.when(F.col("mean") > 0, F.log10("mean")).alias("log10_mean"),
    )


def step_noise(readings: DataFrame, measure: str = "PSYS", limit: float = 50.0, width: str = "5 minutes") -> DataFrame:
    """Sample std of small consecutive steps (``abs(step) < limit``) per bin of the step's row."""
    w = day_bin_micros(width)
    base = readings.select("meter_id", "ts", clean(measure).alias(measure))
    lagged = with_lags(base, ["meter_id"], value_order(measure), [measure], 1)
    steps = lagged.select("meter_id", "ts", (F.col(measure) - F.col(f"{measure}_lag1")).alias("_s")).filter(
        F.abs(F.col("_s")) < limit
    )
    return steps.groupBy("meter_id", bin_start("ts", w).alias("bin_start")).agg(
        F.count(F.lit(1)).alias("steps"), F.stddev_samp("_s").alias("noise")
    )


def rolling_mean(readings: DataFrame, measure: str = "PSYS", rows: int = 60) -> DataFrame:
    """Trailing mean over the row and the ``rows - 1`` before it, NULL unless all exist and
    are non-NULL; gaps in time are ignored."""
    base = readings.select("meter_id", "ts", clean(measure).alias(measure))
    out = with_trailing_mean(base, ["meter_id"], value_order(measure), measure, rows, "rolling_mean")
    return out.select("meter_id", "ts", measure, "rolling_mean")


# Statistics ``resample_measures`` can compute, by name: ``add`` is the sum, ``var`` the
# sample variance, ``ohlc`` the first, highest, lowest and last value of the bin.
STATISTICS = ("min", "max", "median", "mean", "add", "prod", "var", "ohlc")


def resample_measures(
    readings: DataFrame, measures: Sequence[str], width: str = "5 minutes", how: Sequence[str] = ("mean",)
) -> DataFrame:
    """Tumbling-bin statistics of several measures in one pass.

    Columns are ``<measure>_<stat>`` (``ohlc`` gives ``_open``, ``_high``, ``_low`` and
    ``_close``); every bin from each meter's first to its last bin with a row is present.
    """
    unknown = [h for h in how if h not in STATISTICS]
    if unknown:
        raise ValueError(f"unknown statistics {unknown}")
    w = day_bin_micros(width)
    aggs = []
    for m in measures:
        v = clean(m)
        order = F.when(v.isNotNull(), F.struct(F.col("ts"), v))
        for h in how:
            if h == "min":
                aggs.append(F.min(v).alias(f"{m}_min"))
            elif h == "max":
                aggs.append(F.max(v).alias(f"{m}_max"))
            elif h == "median":
                aggs.append(F.median(v).alias(f"{m}_median"))
            elif h == "mean":
                aggs.append(F.avg(v).alias(f"{m}_mean"))
            elif h == "add":
                aggs.append(F.sum(v).alias(f"{m}_add"))
            elif h == "prod":
                aggs.append(F.when(F.count(v) > 0, F.product(v)).alias(f"{m}_prod"))
            elif h == "var":
                aggs.append(F.var_samp(v).alias(f"{m}_var"))
            else:
                aggs += [
                    F.min_by(v, order).alias(f"{m}_open"),
                    F.max(v).alias(f"{m}_high"),
                    F.min(v).alias(f"{m}_low"),
                    F.max_by(v, order).alias(f"{m}_close"),
                ]
    binned = readings.groupBy("meter_id", bin_start("ts", w).alias("bin_start")).agg(*aggs)
    return dense_bins(binned, ["meter_id"], w)


def _long(readings: DataFrame, values: dict[str, Column]) -> DataFrame:
    """One row per reading and named value that isn't missing."""
    each = F.array(*(F.struct(F.lit(name).alias("measure"), v.alias("v")) for name, v in values.items()))
    return readings.select("meter_id", "ts", F.inline(each)).filter(F.col("v").isNotNull())


def _binned(rows: DataFrame, width: str, statistics: dict[str, Column]) -> DataFrame:
    """Statistics per meter, measure and bin, from each one's first to its last bin with a value."""
    w = day_bin_micros(width)
    binned = rows.groupBy("meter_id", "measure", bin_start("ts", w).alias("bin_start")).agg(*(c.alias(n) for n, c in statistics.items()))
    return dense_bins(binned, ["meter_id", "measure"], w).select("meter_id", "measure", "bin_start", *statistics)


def measure_series(
    readings: DataFrame, measures: Sequence[str] = ("SSYS", "PSYS", "abs_QSYS"), time_range: str = "", width: str = "2 minutes", today: str | dt.date | None = None
) -> DataFrame:
    """Binned means of any measures; ``abs_`` before a name takes absolute values first.

    ``time_range`` is empty for all time, a date, ``start,end`` with the end day included, or a
    relative name such as ``last_week``.
    """
    known = measure_columns(readings)
    unknown = [m for m in measures if m not in known and m.removeprefix("abs_") not in known]
    if unknown:
        raise ValueError(f"unknown measures {unknown}")
    if time_range:
        start, end = resolve_range(time_range.replace(",", ":"), today if today is not None else dt.date.today())
        readings = slice_time(readings, start, end)
    values = {m: clean(m) if m in known else F.abs(clean(m.removeprefix("abs_"))) for m in measures}
    return _binned(_long(readings, values), width, {"mean": F.avg("v")})


def _statistics() -> dict[str, dict[str, Column]]:
    at = F.struct("ts", "v")
    return {
        "min": {"min": F.min("v")},
        "max": {"max": F.max("v")},
        "median": {"median": F.median("v")},
        "mean": {"mean": F.avg("v")},
        "sum": {"sum": F.sum("v")},
        "product": {"product": F.product("v")},
        "variance": {"variance": F.var_samp("v")},
        "ohlc": {"open": F.min_by("v", at), "high": F.max("v"), "low": F.min("v"), "close": F.max_by("v", at)},
    }


#: What ``resample_statistics`` can compute; ``ohlc`` is a bin's first, highest, lowest and last value.
BIN_STATISTICS = ("min", "max", "median", "mean", "sum", "product", "variance", "ohlc")


def resample_statistics(readings: DataFrame, measures: Sequence[str] = ("V1N", "A1", "F"), width: str = "5 minutes", statistics: Sequence[str] = BIN_STATISTICS) -> DataFrame:
    """Chosen statistics of chosen measures per bin, one row per meter, measure and bin."""
    unknown = [s for s in statistics if s not in BIN_STATISTICS]
    if unknown:
        raise ValueError(f"unknown statistics {unknown}")
    known = _statistics()
    return _binned(_long(readings, {m: clean(m) for m in measures}), width, {n: c for s in statistics for n, c in known[s].items()})
