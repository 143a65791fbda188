"""Series of any measures, chosen bin statistics, day checks, and one-sided spectra; XML and store rules."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from meterlytics.operators.decode import decode_device_info
from meterlytics.operators.quality import day_checks
from meterlytics.operators.resample import measure_series, resample_statistics
from meterlytics.operators.spectral import positive_spectrum
from meterlytics.plans.ingest import convert_logs_to_store, read_generation
from meterlytics.sources.xml import parse_xml_snapshots, validate_xml_snapshots

T0 = dt.datetime(2025, 1, 1)


def rows(spark, values, step=60):
    return spark.createDataFrame([("M", T0 + dt.timedelta(seconds=step * i), v) for i, v in enumerate(values)], "meter_id string, ts timestamp, QSYS double")


def test_series_and_statistics(spark):
    df = rows(spark, [-3.0, 1.0, None, None, 2.0, float("nan")])
    got = [(r["measure"], r["bin_start"].minute, r["mean"]) for r in measure_series(df, ["QSYS", "abs_QSYS"]).orderBy("measure", "bin_start").collect()]
    assert got == [("QSYS", 0, -1.0), ("QSYS", 2, None), ("QSYS", 4, 2.0), ("abs_QSYS", 0, 2.0), ("abs_QSYS", 2, None), ("abs_QSYS", 4, 2.0)]
    assert measure_series(df, ["QSYS"], "2025-01-02,2025-01-03").count() == 0
    with pytest.raises(ValueError, match="unknown"):
        measure_series(df, ["XSYS"])
    r = resample_statistics(rows(spark, [4.0, 2.0, 9.0]), ["QSYS"]).collect()[0]
    assert (r["median"], r["product"], r["variance"], r["open"], r["high"], r["low"], r["close"]) == (4, 72, 13, 4, 9, 2, 9)
    assert resample_statistics(df, ["QSYS"], statistics=["sum"]).columns == ["meter_id", "measure", "bin_start", "sum"]


def test_day_checks(spark):
    full = [("M", T0 + dt.timedelta(seconds=600 * i)) for i in range(144)]
    df = spark.createDataFrame([*full, ("M", T0 + dt.timedelta(days=2, hours=5))], "meter_id string, ts timestamp")
    got = [(r["rows"], r["complete"], r["count_status"], r["first_ts"] is None) for r in day_checks(df, low=1, high=143).orderBy("day").collect()]
    assert got == [(144, True, "high", False), (0, False, "low", True), (1, False, "ok", False)]


def test_positive_spectrum(spark):
    got = positive_spectrum(rows(spark, [1.0, 0.0, -1.0, 0.0]), "QSYS").collect()
    assert [(r["k"], r["freq_hz"]) for r in got] == [(1, 0.05)] and np.isclose(got[0]["power"], 4)


def test_xml_documents(spark):
    # Documents made up for the test.
    head = "<sn>M1</sn><paracnt>167</paracnt><datet>1/2/2025 3:04:05</datet>"
    good = f"<?xml version='1.0'?>\n<values>{head}<param0>1</param0><param3> 2 </param3><param0>5</param0></values>\n<!-- end -->"
    bad = [f"<a>{head}</a>text", f"<a>{head}</a><a>{head}</a>", f"<a>{head}</a><a>", f"<a>{head}"]
    df = spark.createDataFrame([(str(i), T0, p) for i, p in enumerate([good, *bad, "<a/>"])], "meter_id string, ts timestamp, payload string")
    reasons = [r["reject_reason"] for r in validate_xml_snapshots(df).orderBy("meter_id").collect()]
    assert reasons == [None, *["malformed"] * 4, "missing_field"]
    parsed = sorted((r["api_no"], r["value_text"]) for r in parse_xml_snapshots(df).collect())
    assert parsed == [(0, "1"), (0, "5"), (3, "2")]


def test_replace_with_no_rows_empties_the_store(spark, tmp_path):
    log = lambda text: spark.createDataFrame([("/logs/log_EM1_2025-01-01.csv", T0, len(text), text)], "path string, modified_at timestamp, length long, content string")
    store = str(tmp_path / "store")
    convert_logs_to_store(spark, log("Date;Time;P1\n01/01/2025;00:00:05;7\n"), store)
    assert read_generation(spark, store).count() == 1
    convert_logs_to_store(spark, log("Date;Time;P1\n"), store, mode="replace")
    assert read_generation(spark, store).count() == 0


def test_unknown_device_code_keeps_the_poll(spark, sf001):
    frames = spark.read.parquet(f"{sf001}/register_frames.parquet")
    model = frames.limit(1).selectExpr("'M' meter_id", "ts", "4 function_code", "1288 start_addr", "1 requested_words", "array(99) words", "received_at")
    covered = [decode_device_info(model.selectExpr("meter_id", "ts", "function_code", f"{a} start_addr", "requested_words", "words", "received_at")).count() for a in range(0x500, 0x521)]
    assert max(covered) == 1
