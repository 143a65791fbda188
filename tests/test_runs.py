"""Whole jobs on small inputs made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from meterlytics.operators.statement import monthly_energy
from meterlytics.plans.ingest import read_store
from meterlytics.plans.runs import daily_ingest_and_report, merged_readings
from meterlytics.session import new_work_dir

DAY = dt.datetime(2025, 1, 1)
READINGS = "meter_id string, ts timestamp, " + ", ".join(
    f"{m} double"
    for m in ("V1N", "V2N", "V3N", "A1", "PF1", "P1", "P2", "P3", "PSYS", "F", "kWh1_imp", "kWh2_imp", "kWh3_imp", "kWhSYS_imp")
)


def reading(ts, **values):
    names = [c.split()[0] for c in READINGS.split(", ")[2:]]
    return ("M1", ts, *[values.get(n) for n in names])


def logs(spark, *files):
    return spark.createDataFrame([(p, DAY, len(c), c) for p, c in files], "path string, modified_at timestamp, length long, content string")


def test_merge_keeps_each_different_row_once(spark):
    stored = spark.createDataFrame(
        [reading(DAY, P1=1.0), reading(DAY, P1=1.0, P2=float("nan")), reading(DAY, P1=2.0), reading(DAY, P1=-0.0)], READINGS
    )
    raw = logs(
        spark,
        ("/in/a.csv", "SN;Date;Time;P1;XX\nM1;1/1/2025;0:0:0;1;5\nM1;1/1/2025;0:0:0;0;5\nM1;1/1/2025;0:0:0;3;5\nbad\n"),
        ("/in/b.csv", "SN;Date;Time\nM1;1/1/2025;0:0:0\n"),
    )
    got = merged_readings(stored, raw)
    assert got.columns == stored.columns
    assert sorted((r["P1"] is None, str(r["P1"])) for r in got.collect()) == [(False, "0.0"), (False, "1.0"), (False, "2.0"), (False, "3.0"), (True, "None")]
    assert merged_readings(got, raw).count() == 5


def test_statement_across_a_reset(spark):
    defs = spark.createDataFrame(
        [(1, "kWhSYS_imp", 10, 1, False, 1.0, 100), (2, "kWh SYS_exp", 20, 1, False, 1.0, 200)],
        "api_no int, csv_code string, int_addr int, int_words int, signed boolean, divisor double, float_addr int",
    )
    reads = [(1, 10, 1000), (20, 10, 3000), (20, 10, 3000), (40, 10, 3500), (50, 10, 200), (50, 20, 9)]
    frames = spark.createDataFrame(
        [("M1", DAY + dt.timedelta(days=d), 3, addr, 1, [v]) for d, addr, v in reversed(reads)],
        "meter_id string, ts timestamp, function_code int, start_addr int, requested_words int, words array<int>",
    )
    got = monthly_energy(frames, defs).orderBy("month").collect()
    assert [(r["month"], r["import_kwh"], r["export_kwh"], r["tariff1_kwh"]) for r in got] == [
        (dt.date(2025, 1, 1), 2.0, None, None),
        (dt.date(2025, 2, 1), 0.7, 0.0, None),
    ]


def test_daily_load_and_report(spark):
    base = new_work_dir(spark, "test-daily")
    stored = spark.createDataFrame([reading(DAY, kWh1_imp=1000.0, kWh2_imp=0.0, kWh3_imp=0.0)], READINGS)
    new = ("/in/M1.csv", "SN;Date;Time;kWh1_imp;kWh2_imp;kWh3_imp\nM1;1/1/2025;23:55:0;3000;0;0\n")
    with pytest.raises(ValueError, match="share the basename"):
        daily_ingest_and_report(spark, stored, logs(spark, new, ("/other/M1.csv", new[1])), f"{base}/store", f"{base}/ledger", base)
    for _ in range(2):
        got = daily_ingest_and_report(spark, stored, logs(spark, new), f"{base}/store", f"{base}/ledger", base).collect()
        assert [(r["day"], r["L1"], r["all_phases"], r["complete"]) for r in got] == [(DAY.date(), 2.0, 2.0, True)]
        assert read_store(spark, f"{base}/store", f"{base}/ledger").count() == 1
