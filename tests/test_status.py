"""State of the fleet and audits of loaded logs on small captures made up for the test."""

from __future__ import annotations

import datetime as dt
from meterlytics.operators.status import fleet_status
from meterlytics.plans.audit import audit_logs
from meterlytics.sources.tables import read_measure_defs

T0 = dt.datetime(2025, 1, 1)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_audit(spark):
    text = "Date;Time;P1\n" + "".join(f"01/01/2025;00:00:{s:02d};1\n" for s in (0, 5, 5, 10)) + "broken\n"
    logs = spark.createDataFrame([("/a/log_M_1.csv", text), ("/b/log_N_1.csv", "Date;Time;P1\n")], "path string, content string")
    ledger = spark.createDataFrame([("log_M_1.csv",), ("LOG_N_1.csv",), ("log_M_1.csv",)], "basename string")
    readings = spark.createDataFrame([("M", at(0)), ("M", at(0)), ("M", at(5)), ("M", at(7)), ("N", at(5))], "meter_id string, ts timestamp")
    assert sorted(map(tuple, audit_logs(logs, ledger, readings).collect())) == [("/a/log_M_1.csv", True, 4, 2, 1), ("/b/log_N_1.csv", False, 0, 0, 0)]


def test_fleet_status(spark, sf001):
    readings = spark.createDataFrame([("A", at(5), 3000.0), ("A", at(5), 4000.0), ("A", at(9), float("nan")), ("D", at(1), None)], "meter_id string, ts timestamp, kWhSYS_imp double")
    frames = spark.createDataFrame([], "meter_id string, ts timestamp, function_code int, start_addr int, requested_words int, words array<int>, received_at timestamp")
    bits = lambda *on: [k in on for k in range(40)]
    coils = [("A", at(3), 1, bits(0)), ("A", at(20), 1, bits(15, 14)), ("A", at(20), 1, bits(1)), ("A", at(30), 0x81, []), ("B", at(2), 1, bits())]
    document = "<d><sn>C</sn><paracnt>167</paracnt><datet>1/1/2025 00:00:07</datet><param0>1</param0></d>"
    payloads = spark.createDataFrame([("X", at(99), document), ("X", at(99), "<d>")], "meter_id string, ts timestamp, payload string")
    status = fleet_status(readings, frames, spark.createDataFrame(coils, "meter_id string, ts timestamp, function_code int, bits array<boolean>"), payloads, read_measure_defs(spark, sf001))
    got = sorted(map(tuple, status.collect()))
    assert got == [("A", at(20), None, "OV1,COM", 4.0), ("B", at(2), None, "", None), ("C", at(7), None, None, None), ("D", at(1), None, None, None)]
