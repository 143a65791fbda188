"""Distributions: summary statistics, exact and approximate quantiles, histograms, steps.

Exact quantiles over a meter's whole history cannot sort the history in one task.  They are
found in one pass after a sketch: ``percentile_approx`` brackets each target rank within a
narrow band of values.  Equal values inside the band are counted first, so that one row per
different value is gathered and sorted: at most ``8 / accuracy`` of a group's values, and one
entry for a value that repeats a million times.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlytics.functions.columns import clean, day_of, equal_width_bin
from meterlytics.operators.sequence import join_by_shares, with_lags

DEFAULT_ACCURACY = 100_000


def _at_rank(i: int, rank: Column) -> Column:
    """The value at a 0-based rank, from band ``i`` or the value next to it on either side."""
    nothing = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(None).cast("double").alias("v"))

    def step(acc: Column, e: Column) -> Column:
        seen = acc["seen"] + e["rows"]
        found = F.when(acc["v"].isNull() & (seen > place), e["v"]).otherwise(acc["v"])
        return F.struct(seen.alias("seen"), found.alias("v"))

    place = rank - F.col(f"_below{i}")
    inside = F.aggregate(f"_band{i}", nothing, step)
    return F.when(place == -1, F.col(f"_prev{i}")).when(
        place >= 0, F.coalesce(inside["v"], F.when(place == inside["seen"], F.col(f"_next{i}")))
    )


def exact_quantiles(
    long: DataFrame,
    keys: Sequence[str],
    value: str,
    qs: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
    spread: Sequence[str] | None = None,
) -> DataFrame:
    """Linear-interpolation quantiles (position ``q (n - 1)``) of ``value`` per group.

    Returns ``keys``, ``_n`` and ``_q`` (an array aligned with ``qs``).  NULL values are
    ignored.  ``spread`` names columns that differ between rows, so that those of one group
    and value can be dealt to many tasks.  A group whose band misses its target rank, which the sketch's error bound rules
    out, gets NULL rather than a wrong value.
    """
    keys = list(keys)
    spread = spread or [*keys, value]
    vals = long.select(*keys, F.col(value).cast("double").alias("_v"), F.xxhash64(*spread).alias("_spread")).filter(F.col("_v").isNotNull())
    margin = 4.0 / accuracy
    probes = []
    for q in qs:
        probes += [max(0.0, q - margin), min(1.0, q + margin)]
    sketch = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", probes, accuracy).alias("_b"),
    )
    v = F.col("_v")
    bands = [(F.col("_b")[2 * i], F.col("_b")[2 * i + 1]) for i in range(len(qs))]
    inside = reduce(or_, [v.between(lo, hi) for lo, hi in bands])
    # Rows outside every band share one group per key; Spark combines them before the shuffle.
    counted = (
        join_by_shares(vals, sketch, keys, ["_spread"])
        .groupBy(*keys, "_n", "_b", F.when(inside, v).alias("_same"))
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(v < lo).alias(f"_below{i}") for i, (lo, _) in enumerate(bands)],
            # The sketch's rank for a probe can round one place either way, so the nearest
            # value on each side of the band is kept too.
            *[F.max(F.when(v < lo, v)).alias(f"_prev{i}") for i, (lo, _) in enumerate(bands)],
            *[F.min(F.when(v > hi, v)).alias(f"_next{i}") for i, (_, hi) in enumerate(bands)],
        )
    )
    entry = F.struct(F.col("_same").alias("v"), F.col("_rows").alias("rows"))
    picked = counted.groupBy(*keys, "_n").agg(
        *[F.sum(f"_below{i}").alias(f"_below{i}") for i in range(len(qs))],
        *[F.max(f"_prev{i}").alias(f"_prev{i}") for i in range(len(qs))],
        *[F.min(f"_next{i}").alias(f"_next{i}") for i in range(len(qs))],
        *[F.sort_array(F.collect_list(F.when(F.col("_same").between(lo, hi), entry))).alias(f"_band{i}") for i, (lo, hi) in enumerate(bands)],
    )
    outs = []
    for i, q in enumerate(qs):
        pos = F.lit(q) * (F.col("_n") - 1)
        t = F.floor(pos).cast("long")
        lo_v, hi_v = _at_rank(i, t), _at_rank(i, F.least(t + 1, F.col("_n") - 1))
        outs.append(lo_v + (pos - t) * (hi_v - lo_v))
    return picked.select(*keys, "_n", F.array(*outs).alias("_q"))


DESCRIBE_MEASURES = ("V1N", "PSYS", "F", "PF1")
ABSOLUTE_MEASURES = ("PF1",)


def _describe_long(readings: DataFrame, measures: Sequence[str], absolute: Sequence[str]) -> DataFrame:
    vals = []
    for m in measures:
        v = clean(m)
        if m in absolute:
            v = F.abs(v)
        vals.append(v.alias(m))
    wide = readings.select("meter_id", "ts", *vals)
    return wide.unpivot(["meter_id", "ts"], list(measures), "measure", "value")


def _moments(long: DataFrame) -> DataFrame:
    return long.groupBy("meter_id", "measure").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def describe_measures(
    readings: DataFrame,
    measures: Sequence[str] = DESCRIBE_MEASURES,
    absolute: Sequence[str] = ABSOLUTE_MEASURES,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Per meter and measure: count, mean, sample std, min, exact quartiles, max."""
    long = _describe_long(readings, measures, absolute)
    moments = _moments(long)
    quart = exact_quantiles(long, ["meter_id", "measure"], "value", [0.25, 0.5, 0.75], accuracy, ["meter_id", "ts"])
    return _describe_out(moments, quart)


def describe_measures_approx(
    readings: DataFrame,
    measures: Sequence[str] = DESCRIBE_MEASURES,
    absolute: Sequence[str] = ABSOLUTE_MEASURES,
    accuracy: int = 10_000,
) -> DataFrame:
    """As ``describe_measures`` with sketch quartiles (rank error at most count / accuracy)."""
    long = _describe_long(readings, measures, absolute)
    stats = long.groupBy("meter_id", "measure").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return stats.select(
        "meter_id", "measure", "count", "mean", "std", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max",
    )


def _describe_out(moments: DataFrame, quart: DataFrame) -> DataFrame:
    out = moments.join(quart.drop("_n"), ["meter_id", "measure"], "left")
    return out.select(
        "meter_id", "measure", "count", "mean", "std", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max",
    )


def value_order(value: str) -> list[Column]:
    """Order of a series: by time, ties by the value ascending with NULL first."""
    return [F.col("ts"), F.col(value).asc_nulls_first()]


def meters(readings: DataFrame) -> DataFrame:
    return readings.select("meter_id").distinct()


def bin_grid(keys: DataFrame, lo: float, hi: float, bins: int) -> DataFrame:
    """Every bin of an equal-width histogram for every row of ``keys``."""
    width = (hi - lo) / bins
    return keys.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")).withColumn(
        "bin_start", F.lit(float(lo)) + F.col("bin") * F.lit(width)
    )


def histogram(readings: DataFrame, measure: str = "P1", lo: float = 0.0, hi: float = 4000.0, bins: int = 400) -> DataFrame:
    """Equal-width histogram per meter, every bin present; ``hi`` falls in the last bin."""
    counted = (
        readings.select("meter_id", equal_width_bin(clean(measure), lo, hi, bins).alias("bin"))
        .filter(F.col("bin").isNotNull())
        .groupBy("meter_id", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return _histogram_out(meters(readings), counted, lo, hi, bins)


def _histogram_out(keys: DataFrame, counted: DataFrame, lo, hi, bins) -> DataFrame:
    grid = bin_grid(keys, lo, hi, bins)
    return grid.join(counted, ["meter_id", "bin"], "left").select(
        "meter_id", "bin", "bin_start", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def diff_series(readings: DataFrame, measure: str = "PSYS", periods: int = 1) -> DataFrame:
    """``x[i] - x[i - periods]`` per meter in time order; NULL for the first rows."""
    base = readings.select("meter_id", "ts", clean(measure).alias(measure))
    lagged = with_lags(base, ["meter_id"], value_order(measure), [measure], periods)
    return lagged.select("meter_id", "ts", measure, (F.col(measure) - F.col(f"{measure}_lag{periods}")).alias("diff"))


def pooled_steps(readings: DataFrame, measure: str = "PSYS", max_lag: int = 4) -> DataFrame:
    """Absolute differences at lags 1 to ``max_lag``, all kept, one row per step."""
    base = readings.select("meter_id", "ts", clean(measure).alias(measure))
    lagged = with_lags(base, ["meter_id"], value_order(measure), [measure], max_lag)
    return _explode_steps(lagged, measure, max_lag).select("meter_id", "ts", "lag", "step")


def _explode_steps(lagged: DataFrame, measure: str, max_lag: int) -> DataFrame:
    steps = F.array(
        *[
            F.struct(F.lit(lag).alias("lag"), F.abs(F.col(measure) - F.col(f"{measure}_lag{lag}")).alias("step"))
            for lag in range(1, max_lag + 1)
        ]
    )
    cols = [c for c in lagged.columns if not c.startswith("_") and "_lag" not in c]
    return lagged.select(*cols, F.inline(F.filter(steps, lambda s: s["step"].isNotNull())))


def step_histogram(
    readings: DataFrame,
    measure: str = "PSYS",
    max_lag: int = 4,
    lo: float = 1.0,
    hi: float = 1000.0,
    bins: int = 999,
) -> DataFrame:
    """Histogram per meter of absolute steps at lags 1 to ``max_lag`` pooled."""
    steps = pooled_steps(readings, measure, max_lag)
    counted = (
        steps.select("meter_id", equal_width_bin(F.col("step"), lo, hi, bins).alias("bin"))
        .filter(F.col("bin").isNotNull())
        .groupBy("meter_id", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return _histogram_out(meters(readings), counted, lo, hi, bins)


DAILY_STEP_MEASURES = ("P1", "P2", "P3", "PSYS")


def daily_step_histogram(
    readings: DataFrame,
    measures: Sequence[str] = DAILY_STEP_MEASURES,
    max_lag: int = 4,
    lo: float = 0.0,
    hi: float = 4000.0,
    bins: int = 400,
) -> DataFrame:
    """Per meter, day and measure: histogram of absolute steps at lags 1 to ``max_lag`` that
    stay inside the day, every bin of every day in the meter's range, with log10 counts."""
    wide = readings.select("meter_id", "ts", *[clean(m).alias(m) for m in measures])
    long = wide.unpivot(["meter_id", "ts"], list(measures), "measure", "value").withColumn("day", day_of("ts"))
    lagged = with_lags(long, ["meter_id", "measure"], value_order("value"), ["value"], max_lag, same="day")
    steps = _explode_steps(lagged, "value", max_lag)
    counted = (
        steps.select("meter_id", "day", "measure", equal_width_bin(F.col("step"), lo, hi, bins).alias("bin"))
        .filter(F.col("bin").isNotNull())
        .groupBy("meter_id", "day", "measure", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    days = (
        readings.groupBy("meter_id")
        .agg(F.min(day_of("ts")).alias("_a"), F.max(day_of("ts")).alias("_b"))
        .select("meter_id", F.explode(F.sequence("_a", "_b")).alias("day"))
    )
    keys = days.select("*", F.explode(F.array(*[F.lit(m) for m in measures])).alias("measure"))
    grid = keys.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counted, ["meter_id", "day", "measure", "bin"], "left").withColumn(
        "count", F.coalesce(F.col("count"), F.lit(0)).cast("long")
    )
    return out.select(
        "meter_id", "day", "measure", "bin", "count",
        F.when(F.col("count") > 0, F.log10(F.col("count").cast("double"))).alias("log10_count"),
    )
