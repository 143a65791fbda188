"""Physical plans: filters reach the scan, daily reports scan once, Python only where needed."""

from __future__ import annotations

import pytest

from meterlytics.plans import jobs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_slice_pushes_time_range_to_scan(spark, sf001):
    text = plan(jobs.slice_time(spark, sf001))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in text and "LessThan(ts," in text


def test_daily_report_scans_readings_once(spark, sf001):
    text = plan(jobs.energy_per_day(spark, sf001))
    assert text.count("FileScan parquet") == 1
    assert "ReadSchema: struct<meter_id:string,ts:timestamp,kWh1_imp:double,kWh2_imp:double,kWh3_imp:double>" in text


@pytest.mark.parametrize(
    "name",
    ["energy_per_day", "daily_counts", "resample", "histogram", "diff_series", "rolling_mean", "decode_int_registers",
     "decode_float_registers", "parse_log_files", "parse_xml_snapshots", "alarm_episodes", "describe_measures"],
)
def test_no_python_in_column_work(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["ewma", "throttle_snapshots", "power_spectrum"])
def test_python_only_in_sequential_and_spectral_work(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert any(node in text for node in PYTHON_NODES)
