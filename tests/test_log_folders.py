"""Log files in folders: written, read back, loaded once, streamed, and late ones restating a daily report. All readings are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from meterlytics.plans.ingest import read_store
from meterlytics.plans.log_folders import export_log_files, load_log_folder
from meterlytics.sources.logs import log_readings, read_log_folder

T0 = dt.datetime(2025, 1, 1)
COUNTERS = ("kWh1_imp", "kWh2_imp", "kWh3_imp", "kWhSYS_imp")
SCHEMA = "meter_id string, ts timestamp, PF1 double, kWhSYS_exp double"
DEFS = "api_no long, csv_code string, code string, unit string"


def readings(spark):
    at = lambda seconds: T0 + dt.timedelta(seconds=seconds)
    rows = [("M1", at(86399.25), 0.5, 16777217.0), ("M1", at(86399.75), -0.25, None), ("M1", at(5), float("nan"), 2.0), ("M1", at(5), -1.0, 1.5), ("M1", at(5), -1.0, 1.5), ("M1", at(86400), 0.75, 3.0), ("M2", at(7), None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def exported(spark, tmp_path):
    defs = spark.createDataFrame([(9, "PF1", "PF1", ""), (4, "kWh SYS_exp", "E", "Wh"), (1, "P9", "P9", "W")], DEFS)
    return export_log_files(spark, readings(spark), defs, f"{tmp_path}/logs")


def test_files_hold_every_reading(spark, tmp_path, exported):
    got = {}
    for r in sorted(exported.collect()):
        got.setdefault(r["file"], []).append(r["line"])
    assert got == {
        "log_M1_2025-01-01.csv": ["Date;Time;kWh SYS_exp;PF1", "01/01/2025;00:00:05;1.500;-1.000", "01/01/2025;00:00:05;1.500;-1.000", "01/01/2025;00:00:05;2.000;", "01/01/2025;23:59:59;16777217.000;0.500", "01/01/2025;23:59:59;;-0.250"],
        "log_M1_2025-01-02.csv": ["Date;Time;kWh SYS_exp;PF1", "02/01/2025;00:00:00;3.000;0.750"],
        "log_M2_2025-01-01.csv": ["Date;Time;kWh SYS_exp;PF1", "01/01/2025;00:00:07;;"],
    }
    assert (tmp_path / "logs/log_M1_2025-01-02.csv").read_bytes().endswith(b"0.750\n")
    back = log_readings(read_log_folder(spark, f"{tmp_path}/logs"), ["PF1", "kWhSYS_exp"]).drop("path")
    want = [(r["meter_id"], r["ts"].replace(microsecond=0), None if r["PF1"] != r["PF1"] else r["PF1"], r["kWhSYS_exp"]) for r in readings(spark).collect()]
    assert sorted(map(str, map(tuple, back.collect()))) == sorted(map(str, want))


def test_folder_loads_once_in_single_precision(spark, tmp_path, exported):
    paths = [f"{tmp_path}/{name}" for name in ("logs", "store", "ledger", "out")]
    rows = load_log_folder(spark, *paths, absolute=["PF1", "P7"], kilo=["kWhSYS_exp"]).collect()
    assert len(rows) == 7 * 4 and {r["path"] for r in rows} == {"/log_M1_2025-01-01.csv", "/log_M1_2025-01-02.csv", "/log_M2_2025-01-01.csv"}
    first = {r["measure"]: r["value"] for r in rows if r["line_no"] == 5 and r["path"] == "/log_M1_2025-01-01.csv"}
    assert first == {"PF1": 0.5, "abs_PF1": 0.5, "kWhSYS_exp": 16777216.0, "kilo_kWhSYS_exp": float(np.float32(16777.217))}
    assert load_log_folder(spark, *paths).count() == 0
    store = read_store(spark, *paths[1:3])
    assert store.count() == 7 and dict(store.dtypes)["abs_PF1"] == "float" and sorted(r[0] for r in store.filter("PF1 < 0").select("abs_PF1").collect()) == [0.25, 1.0, 1.0]
