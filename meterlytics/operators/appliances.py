"""When appliances of fixed power ran, from the steps they leave in a phase's power."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlytics.functions.columns import clean
from meterlytics.functions.shipping import send_with_tasks
from meterlytics.operators.distributions import value_order
from meterlytics.operators.sequence import with_lags
from meterlytics.session import new_work_dir

PHASES = {"P1": 1, "P2": 2, "P3": 3}
_RUN = "meter_id string, phase int, on_us long, off_us long, power_w double"


class OpenRuns:
    """Switch-on steps that no switch-off step has ended yet, filed by power."""

    def __init__(self, match: float):
        self.match, self.width, self.added = match, max(2 * match, 1.0), 0
        self.bins: dict[int, list[tuple[int, int, float]]] = {}

    def add(self, at: int, power: float) -> None:
        self.added += 1
        self.bins.setdefault(int(power // self.width), []).append((self.added, at, power))

    def end(self, power: float) -> tuple[int, float] | None:
        """Take out the latest run whose power differs by at most ``match``."""
        middle, found = int(power // self.width), []
        for number in (middle - 1, middle, middle + 1):
            latest = next((run for run in reversed(self.bins.get(number, [])) if abs(run[2] - power) <= self.match), None)
            if latest:
                found.append((latest, number))
        if not found:
            return None
        run, number = max(found)
        self.bins[number].remove(run)
        return run[1:]

    def left(self) -> list[tuple[int, float]]:
        return [run[1:] for runs in self.bins.values() for run in runs]


def _pair(steps: DataFrame, keys: list[str], match: float) -> DataFrame:
    """Runs within each group of ``keys``. Steps without a partner have a NULL at the other end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: list[tuple]) -> pa.RecordBatch:
            types = {"meter_id": pa.string(), "phase": pa.int32(), "on_us": pa.int64(), "off_us": pa.int64(), "power_w": pa.float64()}
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in found], t) for k, t in enumerate(types.values())], names=list(types))

        group, runs = None, OpenRuns(match)
        for batch in batches:
            out = []
            for *key, on, off, power in zip(*(batch.column(c).to_pylist() for c in (*keys, "on_us", "off_us", "power_w")), strict=True):
                if key != group:
                    out += [(*group[:2], at, None, size) for at, size in runs.left()] if group else []
                    group, runs = key, OpenRuns(match)
                if off is None:
                    runs.add(on, power)
                else:
                    begun = runs.end(power)
                    out.append((*key[:2], begun[0], off, begun[1]) if begun else (*key[:2], None, off, power))
            yield rows(out)
        if group:
            yield rows([(*group[:2], at, None, size) for at, size in runs.left()])

    # Sorted partitions are read in a stream, so memory holds open runs only.
    ordered = steps.repartition(*keys).sortWithinPartitions(*keys, F.coalesce("on_us", "off_us"))
    return ordered.mapInArrow(run, _RUN)


def appliance_runs(readings: DataFrame, noise: float = 50.0, match: float = 20.0, block_days: int = 7) -> DataFrame:
    """One row per switch-on of at least ``noise`` watts: ``on_ts``, ``off_ts`` and ``power_w``.

    A step is the change from a phase's value before. A step down by ``noise`` or more ends the latest open run
    whose step up differs in size by at most ``match``; without one it is ignored. ``off_ts`` is
    NULL for runs that never end. NULL and NaN values don't count, and of values at one time the largest does.

    Steps are paired within blocks of ``block_days`` first, as the latest partner is the nearest one. Only
    steps without a partner in their block are then paired along the whole meter.
    """
    spark, folder = readings.sparkSession, new_work_dir(readings.sparkSession, "appliances")
    wide = readings.groupBy("meter_id", "ts").agg(*[F.max(clean(p)).alias(p) for p in PHASES])
    values = wide.unpivot(["meter_id", "ts"], list(PHASES), "measure", "value").filter("value is not null")
    change = F.col("value") - F.col("value_lag1")
    steps = with_lags(values, ["meter_id", "measure"], value_order("value"), ["value"], 1).filter(F.abs(change) >= noise)
    at = F.unix_micros("ts")
    steps = steps.select(
        "meter_id",
        F.substring("measure", 2, 1).cast("int").alias("phase"),
        F.floor(at / (block_days * 86_400_000_000)).alias("block"),
        F.when(change > 0, at).alias("on_us"),
        F.when(change < 0, at).alias("off_us"),
        F.abs(change).alias("power_w"),
    )
    _pair(steps, ["meter_id", "phase", "block"], match).write.parquet(folder)
    paired = spark.read.parquet(folder)
    whole = F.col("on_us").isNotNull() & F.col("off_us").isNotNull()
    runs = paired.filter(whole).unionByName(_pair(paired.filter(~whole), ["meter_id", "phase"], match).filter("on_us is not null"))
    return runs.select("meter_id", "phase", F.timestamp_micros("on_us").alias("on_ts"), F.timestamp_micros("off_us").alias("off_ts"), "power_w")


send_with_tasks(__name__)
