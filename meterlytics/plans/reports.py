"""The report bundle: data checks, then all or named reports, each written as a table.

The daily reports share one aggregate keyed by ``(meter_id, day)``; it is computed once,
written below the output folder and read back by each of them, so the readings are scanned
once for all of them.  The other reports read the readings store themselves.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from meterlytics.operators import distributions, energy, quality, resample, select

DailyReport = Callable[[DataFrame], DataFrame]
ReadingsReport = Callable[[DataFrame], DataFrame]

CHECKS = ("data_quality_checks", "day_checks")

DAILY_REPORTS: dict[str, DailyReport] = {
    "data_quality_checks": quality.quality_summary,
    "energy_per_day": energy.energy_per_day_from,
    "daily_meter_summary": energy.daily_meter_summary_from,
    "fleet_daily_energy": energy.fleet_daily_energy_from,
    "weekday_profile": lambda daily: energy.weekday_profile_from(energy.complete_day_energy_from(daily)),
    "weekday_box": lambda daily: energy.weekday_box_from(energy.complete_day_energy_from(daily)),
}

READINGS_REPORTS: dict[str, ReadingsReport] = {
    "day_checks": quality.day_checks,
    "power_series": select.power_series,
    "power_band": resample.power_band,
    "daily_step_histogram": distributions.daily_step_histogram,
    "day_profile": resample.day_profile,
    "detrend_energy": energy.detrend_energy,
    "energy_per_week": energy.energy_per_week,
}


def available_reports() -> list[str]:
    return [*DAILY_REPORTS, *READINGS_REPORTS]


def run_reports(
    spark: SparkSession, readings: DataFrame, out: str, names: Sequence[str] | None = None, minutes: int = 10
) -> DataFrame:
    """Write the checks and the named reports (default: all) in a new folder below ``out``.

    Each run writes into its own ``run=<id>`` folder and never replaces earlier output.
    Returns one row per written table: ``report``, ``path`` and ``rows``.
    """
    wanted = list(available_reports() if names is None else names)
    unknown = [n for n in wanted if n not in DAILY_REPORTS and n not in READINGS_REPORTS]
    if unknown:
        raise ValueError(f"unknown reports {unknown}")
    todo = list(dict.fromkeys([*CHECKS, *wanted]))
    base = f"{out.rstrip('/')}/run={uuid.uuid4().hex}"
    daily_path = f"{base}/_daily"
    energy.summary_facts(readings, minutes).write.parquet(daily_path)
    daily = spark.read.parquet(daily_path)
    written = []
    for name in todo:
        path = f"{base}/{name}"
        table = DAILY_REPORTS[name](daily) if name in DAILY_REPORTS else READINGS_REPORTS[name](readings)
        table.write.parquet(path)
        written.append((name, path))
    listing = [(name, path, spark.read.parquet(path).count()) for name, path in written]
    return spark.createDataFrame(listing, "report string, path string, rows long")
