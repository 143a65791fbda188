"""Log parsing, conversion and ledger-committed ingest on small log files built here."""

from __future__ import annotations

import datetime as dt
import re
import uuid

import pytest
from pyspark.sql import functions as F

from meterlytics.plans.ingest import (
    convert_logs_to_store,
    ingest_new_log_files,
    load_files,
    read_generation,
    read_ledger,
    read_store,
    seed_ledger,
    unseen_files,
)
from meterlytics.session import work_root
from meterlytics.sources.logs import log_lines, log_readings, parse_log_files, rejected_log_lines

T0 = dt.datetime(2025, 1, 2, 3, 4, 5)

# Made-up log files for the test: a device export with CRLF line ends, a byte-order mark,
# a cut-off last line, a short line, a repeated header and odd values; and a logger file.
EXPORT = (
    "\ufeffSN;Date;Time;P1;kWh SYS_exp;ACTUAL_TARIFF_(EC)\r\n"
    "M1;01/01/2025;00:00:04;1.5;10;01\r\n"
    "M1;1/1/2025;0:0:9; 2.5e1;nan;01\r\n"
    "\r\n"
    "M1;01/01/2025;00:00:14;---\r\n"
    "SN;Date;Time;P1;kWh SYS_exp;ACTUAL_TARIFF_(EC)\r\n"
    "M1;01/01/2025;00:00:19;;11;01\r\n"
    "M1;01/01/2025;00:00:2"
)
LOGGER = "Date;Time;P2\n01/01/2025;00:00:05;7\n"


def files_df(spark, files):
    rows = [(p, T0, len(c), c) for p, c in files]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, length bigint, content string")


@pytest.fixture
def logs(spark):
    return files_df(spark, [("/land/a/M1_20250101.csv", EXPORT), ("/land/b/log_M2_2025-01-01.csv", LOGGER)])


def test_parse_rules(spark, logs):
    got = sorted(
        (r["path"].split("/")[-1], r["line_no"], r["meter_id"], r["ts"].second, r["measure"], r["value"])
        for r in parse_log_files(logs).collect()
    )
    assert got == [
        ("M1_20250101.csv", 2, "M1", 4, "P1", 1.5),
        ("M1_20250101.csv", 2, "M1", 4, "kWhSYS_exp", 10.0),
        ("M1_20250101.csv", 3, "M1", 9, "P1", 25.0),
        ("M1_20250101.csv", 3, "M1", 9, "kWhSYS_exp", None),
        ("M1_20250101.csv", 7, "M1", 19, "P1", None),
        ("M1_20250101.csv", 7, "M1", 19, "kWhSYS_exp", 11.0),
        ("log_M2_2025-01-01.csv", 2, "M2", 5, "P2", 7.0),
    ]


def test_rejected_lines(spark, logs):
    got = sorted((r["line_no"], r["reason"]) for r in rejected_log_lines(logs).collect())
    assert got == [(5, "field_count"), (6, "timestamp"), (8, "incomplete")]


def scratch(spark) -> str:
    return f"{work_root(spark)}/test-{uuid.uuid4().hex[:10]}"


def test_convert_append_and_replace(spark, logs):
    base = scratch(spark)
    convert_logs_to_store(spark, logs, f"{base}/store", "append")
    convert_logs_to_store(spark, logs, f"{base}/store", "append")
    assert read_generation(spark, f"{base}/store").count() == 2 * 4
    convert_logs_to_store(spark, logs, f"{base}/store", "replace")
    assert read_generation(spark, f"{base}/store").count() == 4


def test_ingest_once_per_basename(spark, logs):
    base = scratch(spark)
    ledger = f"{base}/ledger"
    known = spark.createDataFrame([(T0, "/old/M1_20250101.csv", "M1_20250101.csv")], "dt timestamp, path string, basename string")
    seed_ledger(spark, known, ledger)
    rows, entries = ingest_new_log_files(spark, logs, f"{base}/store", ledger, f"{base}/manifests")
    assert {r["meter_id"] for r in rows.collect()} == {"M2"}
    assert [r["basename"] for r in entries.collect()] == ["log_M2_2025-01-01.csv"]
    again, more = ingest_new_log_files(spark, logs, f"{base}/store", ledger, f"{base}/manifests")
    assert again.count() == 0 and more.count() == 0
    assert read_store(spark, f"{base}/store", ledger).count() == 1


def test_crashed_load_is_not_visible(spark, logs):
    base = scratch(spark)
    ledger, store = f"{base}/ledger", f"{base}/store"
    # A load that wrote its rows but died before its ledger entry.
    taken = unseen_files(logs, read_ledger(spark, ledger))
    load_files(spark, logs, taken, store, f"{base}/crashed-ledger")
    assert spark.read.parquet(store).count() == 4
    assert read_store(spark, store, ledger).count() == 0
    ingest_new_log_files(spark, logs, store, ledger, f"{base}/manifests")
    assert read_store(spark, store, ledger).count() == 4


def test_two_new_files_with_one_basename_fail(spark):
    base = scratch(spark)
    twins = files_df(spark, [("/a/log_M2_x.csv", LOGGER), ("/b/log_M2_x.csv", LOGGER)])
    with pytest.raises(ValueError):
        ingest_new_log_files(spark, twins, f"{base}/store", f"{base}/ledger", f"{base}/manifests")
    assert read_ledger(spark, f"{base}/ledger").count() == 0


def test_unseen_is_case_sensitive(spark, logs):
    ledger = spark.createDataFrame([(T0, "/x", "m1_20250101.csv", None, None)], read_ledger(spark, "/nonexistent-ledger").schema)
    got = sorted(r["basename"] for r in unseen_files(logs, ledger).collect())
    assert got == ["M1_20250101.csv", "log_M2_2025-01-01.csv"]


def test_format_round_trip(spark):
    from meterlytics.operators.formatting import csv_header, format_log_lines

    readings = spark.createDataFrame(
        [("M1", T0, 1.25, -2.0, None), ("M1", T0 + dt.timedelta(seconds=5), 0.5, 3.0, 4.0)],
        "meter_id string, ts timestamp, P1 double, P2 double, P3 double",
    )
    lines = [r["line"] for r in format_log_lines(readings).orderBy("ts").collect()]
    assert lines[0] == "02/01/2025;03:04:05;1.250;-2.000;"
    content = "\n".join([csv_header(), *lines]) + "\n"
    back = parse_log_files(files_df(spark, [("/x/log_M1_2025-01-02.csv", content)]))
    got = sorted((r["ts"], r["measure"], r["value"]) for r in back.collect())
    assert (T0, "P2", -2.0) in got and (T0, "P3", None) in got and len(got) == 6
    assert back.filter(F.col("meter_id") != "M1").count() == 0


def test_lines_do_not_carry_the_whole_file(spark):
    lines = 3000
    text = "Date;Time;P1\n" + "".join(f"01/01/2025;{i // 3600}:{i // 60 % 60}:{i % 60};{i}\n" for i in range(lines))
    logs = spark.createDataFrame([("/in/log_M1_2025-01-01.csv", text)], "path string, content string")
    plan = log_lines(logs)._jdf.queryExecution().executedPlan().toString()
    (kept,) = re.findall(r"Generate posexplode\(.*?\), \[(.*?)\]", plan)
    assert "path" in kept and "_lines" not in kept
    assert log_readings(logs, ["P1", "P2"]).selectExpr("count(distinct meter_id, ts)", "sum(P1)", "count(P2)").first()[:] == (lines, lines * (lines - 1) / 2, 0)


def test_files_of_one_stored_part_are_split_in_several_tasks(spark):
    logs = files_df(spark, [(f"/in/log_M{k}_2025-01-01.csv", LOGGER) for k in range(40)]).coalesce(1)
    option = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(option)
    spark.conf.set(option, "false")
    try:
        tasks = log_lines(logs).groupBy(F.spark_partition_id()).count().count()
    finally:
        spark.conf.set(option, before)
    assert tasks > 1
