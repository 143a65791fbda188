"""Worked examples: small inputs built here, with the values the operators must give.

Every frame, document and reading below is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlytics.operators import alarms, decode, distributions, quality, resample, select, sequence
from meterlytics.operators.smoothing import ewma
from meterlytics.operators.spectral import power_spectrum

FRAME_SCHEMA = "meter_id string, ts timestamp, function_code int, start_addr int, requested_words int, words array<int>, received_at timestamp"
T0 = dt.datetime(2025, 4, 8, 13, 29, 32)


def readings_df(spark, rows, cols):
    schema = ", ".join(["meter_id string", "ts timestamp"] + [f"{c} double" for c in cols])
    return spark.createDataFrame(rows, schema)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def catalog(spark):
    # A few catalog rows with the layouts the device uses.
    rows = [
        (0, "V1", "V1N", "real_time", "V1N", "1", False, 0x00, 2, 1000.0, 0x1000, "V"),
        (7, "A1", "A1", "real_time", "A1", "1", True, 0x0E, 2, 1000.0, 0x100E, "A"),
        (11, "PF1", "PF1", "real_time", "PF1", "1", True, 0x18, 1, 1000.0, 0x1016, ""),
        (28, "F", "F", "real_time", "F", "sys", False, 0x40, 1, 1000.0, 0x1038, "Hz"),
        (30, "+kWh1", "kWh1_imp", "total", "kWh1", "1", False, 0x100, 3, 10.0, 0x1100, "Wh"),
    ] + [
        (150 + k, f"p{k}", name, "partial", name, "sys", False, 0x400 + 3 * k, 3, 10.0, 0x1400 + 2 * k, "Wh")
        for k, name in enumerate(
            ["kWhSYS_PAR_imp", "kWhSYS_PAR_exp", "kVAhSYS_L_PAR_imp", "kVAhSYS_L_PAR_exp", "kVAhSYS_C_PAR_imp",
             "kVAhSYS_C_PAR_exp", "kvarhSYS_L_PAR_imp", "kvarhSYS_L_PAR_exp", "kvarhSYS_C_PAR_imp", "kvarhSYS_C_PAR_exp"]
        )
    ]
    schema = ("api_no bigint, code string, csv_code string, group_name string, description string, phase string, "
              "signed boolean, int_addr int, int_words int, divisor double, float_addr int, unit string")
    return spark.createDataFrame(rows, schema)


def frame(spark, start, words, fc=4, requested=None):
    return spark.createDataFrame(
        [("M1", T0, fc, start, len(words) if requested is None else requested, words, T0)], FRAME_SCHEMA
    )


@pytest.mark.parametrize(
    "start,words,csv,value",
    [
        (0x00, [0x0003, 0x8C2F], "V1N", 232.495),
        (0x0E, [0x8000, 0x05DC], "A1", -1.5),
        (0x18, [0x83E8], "PF1", -1.0),
        (0x40, [0xC350], "F", 50.0),
        (0x100, [1, 0, 0], "kWh1_imp", 429496729.6),
    ],
)
def test_integer_registers(spark, start, words, csv, value):
    got = decode.decode_int_registers(frame(spark, start, words), catalog(spark)).collect()
    assert [(r["csv_code"], r["value"]) for r in got] == [(csv, pytest.approx(value))]


def test_integer_frames_ignore_trailing_words_and_partial_measures(spark):
    got = decode.decode_int_registers(frame(spark, 0x00, [0x0003, 0x8C2F, 0x0001]), catalog(spark)).collect()
    assert [r["csv_code"] for r in got] == ["V1N"]


def test_float_registers(spark):
    rows = decode.decode_float_registers(frame(spark, 0x1000, [0x4368, 0x8000]), catalog(spark)).collect()
    assert [(r["csv_code"], r["value"]) for r in rows] == [("V1N", 232.5)]
    neg = decode.decode_float_registers(frame(spark, 0x1000, [0xC2F7, 0x0000]), catalog(spark)).collect()
    assert neg[0]["value"] == -123.5
    inf = decode.decode_float_registers(frame(spark, 0x1000, [0x7F80, 0x0000]), catalog(spark)).collect()
    assert inf[0]["value"] is None


def test_float_matches_numpy_for_many_bit_patterns(spark):
    rng = np.random.default_rng(7)
    pats = [int(x) for x in rng.integers(0, 2**32, 500)] + [0, 1, 0x007FFFFF, 0x80000001, 0x3F800000]
    rows = [("M1", T0, 4, 0x1000, 2, [p >> 16, p & 0xFFFF], T0) for p in pats]
    df = spark.createDataFrame(rows, FRAME_SCHEMA)
    got = decode.decode_float_registers(df, catalog(spark)).select("value").collect()
    for p, r in zip(pats, got):
        want = float(np.array([p], dtype=np.uint32).view(np.float32)[0])
        if np.isfinite(want):
            assert r["value"] == want
        else:
            assert r["value"] is None


def test_rejected_frames(spark):
    df = spark.createDataFrame(
        [
            ("M1", T0, 0x84, 0, 2, [], T0),
            ("M1", T0, 4, 0, 300, [0] * 300, T0),
            ("M1", T0, 4, 0, 3, [1, 2], T0),
            ("M1", T0, 4, 0, 2, [1, 2], T0),
        ],
        FRAME_SCHEMA,
    )
    reasons = [r["reject_reason"] for r in decode.validate_register_frames(df).collect()]
    assert reasons == ["exception", "too_many_words", "word_count", None]


def test_device_info(spark):
    words = [0] * 33
    words[0:5] = [0x4D30, 0x3030, 0x3030, 0x3030, 0x3031]
    words[5], words[6], words[7], words[8] = 8, 2, 102, 200
    words[0x0B], words[0x0C], words[0x0D], words[0x11], words[0x12] = 1, 0, 1, 2, 1
    words[0x18:0x1D] = [0x4D30, 0x3030, 0x3030, 0x3030, 0x3032]
    words[0x1F], words[0x20] = 5, 7
    row = decode.decode_device_info(frame(spark, 0x500, words)).collect()[0]
    assert row["serial"] == "M000000001" and row["m_serial"] == "M000000002"
    assert (row["model"], row["meter_type"], row["firmware"], row["hardware"]) == (8, 2, "1.02", "2.00")
    assert (row["tariff"], row["pri_sec"], row["error"], row["fsa"], row["wiring"]) == (1, 0, 1, 2, 1)
    assert (row["m_firmware"], row["m_hardware"]) == (".5", ".7")
    unknown = list(words)
    unknown[5] = 7
    assert decode.decode_device_info(frame(spark, 0x500, unknown)).collect()[0]["model"] is None


def test_device_info_one_frame_per_field(spark):
    df = frame(spark, 0x507, [102]).unionByName(frame(spark, 0x505, [3]))
    row = decode.decode_device_info(df).collect()[0]
    assert (row["firmware"], row["model"], row["serial"]) == ("1.02", 3, None)


def test_partial_status(spark):
    got = decode.decode_partial_status(frame(spark, 0x517, [0x0005]), catalog(spark)).filter("running").collect()
    assert sorted(r["csv_code"] for r in got) == ["kVAhSYS_L_PAR_imp", "kWhSYS_PAR_imp"]


def coil(spark, rows):
    return spark.createDataFrame(rows, "meter_id string, ts timestamp, function_code int, bits array<boolean>, received_at timestamp")


def bits(*on, n=40):
    return [i in on for i in range(n)]


def test_alarm_bits(spark):
    df = coil(spark, [("M1", T0, 1, bits(1, 14, 32), T0), ("M1", T0, 0x81, [], T0), ("M1", T0, 1, bits(1, n=32), T0)])
    decoded = alarms.decode_alarm_bits(df).collect()
    assert len(decoded) == 26
    assert sorted(r["code"] for r in alarms.active_alarms(df).collect()) == ["F", "OV1"]


def test_alarm_episodes(spark):
    rows = [("M1", at(s), 1, bits(*on), T0) for s, on in [(0, [1]), (5, [1]), (10, []), (15, [1, 32]), (15, [1]), (20, [32])]]
    rows.append(("M1", at(12), 0x81, [], T0))  # an exception reply neither ends nor joins an episode
    got = sorted((r["code"], r["start_ts"], r["end_ts"], r["reads"]) for r in alarms.alarm_episodes(coil(spark, rows)).collect())
    assert got == [("F", at(15), at(20), 2), ("OV1", at(0), at(5), 2), ("OV1", at(15), at(15), 1)]


def test_alarm_episodes_place_reads_once_per_meter(spark, monkeypatch):
    keys = []
    widths = sequence.chunk_widths
    monkeypatch.setattr(sequence, "chunk_widths", lambda df, by, *rest: keys.append(list(by)) or widths(df, by, *rest))
    rows = [("M1", at(0), 1, bits(1, 2), T0), ("M1", at(5), 1, bits(2), T0), ("M2", at(0), 1, bits(), T0)]
    got = sorted((r["meter_id"], r["code"], r["reads"]) for r in alarms.alarm_episodes(coil(spark, rows)).collect())
    assert got == [("M1", "OV1", 1), ("M1", "OV2", 2)] and keys == [["meter_id"]]


def test_completeness_window(spark):
    day = dt.datetime(2025, 4, 8)
    rows = [("A", day + dt.timedelta(minutes=10), 1.0), ("A", day + dt.timedelta(hours=23, minutes=55, seconds=59), 1.0),
            ("B", day, 1.0), ("B", day + dt.timedelta(hours=23, minutes=56), 1.0)]
    got = {r["meter_id"]: r["complete"] for r in quality.day_completeness(readings_df(spark, rows, ["P1"])).collect()}
    assert got == {"A": True, "B": False}


def test_histogram_edges(spark):
    rows = [("M", at(i), v) for i, v in enumerate([0.0, 10.0, 4000.0, 4001.0, None])]
    got = {r["bin"]: r["count"] for r in distributions.histogram(readings_df(spark, rows, ["P1"])).filter("count > 0").collect()}
    assert got == {0: 1, 1: 1, 399: 1}


def test_steps_never_cross_midnight(spark):
    rows = [("M", dt.datetime(2025, 4, 8, 23, 59, 55), 0.0, 0.0, 0.0, 0.0), ("M", dt.datetime(2025, 4, 9), 500.0, 500.0, 500.0, 500.0)]
    out = distributions.daily_step_histogram(readings_df(spark, rows, ["P1", "P2", "P3", "PSYS"]))
    assert out.filter("count > 0").count() == 0
    assert out.count() == 2 * 4 * 400


def test_rolling_mean_example(spark):
    rows = [("M", at(i), v) for i, v in enumerate([1.0, 2.0, None, 4.0, 5.0])]
    got = [r["rolling_mean"] for r in resample.rolling_mean(readings_df(spark, rows, ["PSYS"]), rows=2).orderBy("ts").collect()]
    assert got == [None, 1.5, None, None, 4.5]


def test_ewma_example(spark):
    rows = [("M", at(i), v) for i, v in enumerate([1.0, 2.0, None, 4.0])]
    got = [r["ewma"] for r in ewma(readings_df(spark, rows, ["PSYS"])).orderBy("ts").collect()]
    assert got == pytest.approx([1.0, 1.525, 1.525, 2.492088941])


def test_power_spectrum_example(spark):
    rows = [("M", at(5 * i), v) for i, v in enumerate([1.0, 0.0, -1.0, 0.0])]
    got = power_spectrum(readings_df(spark, rows, ["PSYS"])).orderBy("k").collect()
    assert [r["power"] for r in got] == pytest.approx([0, 4, 0, 4], abs=1e-9)
    assert [r["freq_hz"] for r in got] == pytest.approx([0, 0.05, -0.1, -0.05])


def test_relative_ranges():
    assert select.resolve_range("last_week", "2015-04-15") == (dt.date(2015, 4, 8), dt.date(2015, 4, 15))
    assert select.resolve_range("dbfyesterday", "2015-04-15") == (dt.date(2015, 4, 13),) * 2
    assert select.resolve_range("today+2", "2015-04-15") == (dt.date(2015, 4, 17),) * 2
    assert select.resolve_range("2015-04-01:2015-04-03", "2015-04-15") == (dt.date(2015, 4, 1), dt.date(2015, 4, 3))


def test_slice_time_keeps_end_day(spark):
    rows = [("M", dt.datetime(2025, 3, 7, 23, 59, 59, 999999), 1.0), ("M", dt.datetime(2025, 3, 8), 1.0)]
    assert select.slice_time(readings_df(spark, rows, ["P1"]), "2025-03-01", "2025-03-07").count() == 1


def test_between_time_wraps(spark):
    rows = [("M", dt.datetime(2025, 3, 7, h, m, s, us), 1.0) for h, m, s, us in [(6, 0, 0, 0), (6, 0, 0, 500000), (22, 0, 0, 0), (12, 0, 0, 0)]]
    got = sorted(r["ts"].hour for r in select.between_time(readings_df(spark, rows, ["P1"])).collect())
    assert got == [6, 22]


def test_xml_rejects(spark):
    from meterlytics.sources.xml import validate_xml_snapshots

    params = "".join(f"<param{i}>1</param{i}>" for i in range(167))
    docs = [
        f"<root><sn>M1</sn><paracnt>167</paracnt><datet>8/4/2015 13:29:32</datet>{params}</root>",
        f"<other><sn>M1</sn><paracnt>166</paracnt><datet>8/4/2015 13:29:32</datet>{params}</other>",
        "<root><sn>M1</sn><paracnt>167</paracnt><datet>8/4/2015 13:29:32</datet><param0>1</par",
        "<root><sn>M1</sn><paracnt>167</paracnt></root>",
        "<root><sn>M1</sn><paracnt>167</paracnt><datet>32/4/2015 13:29:32</datet></root>",
    ]
    df = spark.createDataFrame([("M1", T0, d) for d in docs], "meter_id string, ts timestamp, payload string")
    got = [r["reject_reason"] for r in validate_xml_snapshots(df).collect()]
    assert got == [None, "paracnt", "malformed", "missing_field", "datet"]


def test_xml_device_time(spark):
    from meterlytics.sources.xml import parse_xml_snapshots

    doc = "<root>\n <sn> M1 </sn>\n <paracnt>167</paracnt><datet>8/4/2015 13:29:32</datet><param0> 1.5 </param0><param1/></root>"
    df = spark.createDataFrame([("M1", T0, doc)], "meter_id string, ts timestamp, payload string")
    got = sorted((r["api_no"], r["value_text"], r["serial"], r["device_ts"]) for r in parse_xml_snapshots(df).collect())
    assert got == [(0, "1.5", "M1", dt.datetime(2015, 4, 8, 13, 29, 32)), (1, "", "M1", dt.datetime(2015, 4, 8, 13, 29, 32))]


def test_types_are_stable(spark):
    rows = [("M", at(i), float(i)) for i in range(5)]
    out = distributions.pooled_steps(readings_df(spark, rows, ["PSYS"]))
    assert out.schema["lag"].dataType == T.IntegerType()
    assert out.count() == 4 + 3 + 2 + 1


def test_assemble_one_poll(spark):
    frames = frame(spark, 0x00, [0x0003, 0x8C2F]).unionByName(frame(spark, 0x100, [1, 0, 0])).unionByName(frame(spark, 0x1000, [0x4368, 0x8000]))
    rows = decode.assemble_register_snapshots(frames, catalog(spark)).collect()
    assert len(rows) == 1
    assert rows[0]["V1N"] == pytest.approx(232.5) and rows[0]["kWh1_imp"] == pytest.approx(429496729.6)


def test_normalize_columns(spark):
    df = spark.createDataFrame([("M", T0, "X", float("nan"), 1.1)], "meter_id string, ts timestamp, SN string, `kWh SYS_exp` double, P1 double")
    out = select.normalize_columns(df, float32=True)
    assert out.columns == ["meter_id", "ts", "kWhSYS_exp", "P1"]
    row = out.collect()[0]
    assert row["kWhSYS_exp"] is None and row["P1"] == float(np.float32(1.1))


def test_resample_measures_statistics(spark):
    day = dt.datetime(2025, 4, 8)
    rows = [("M", day + dt.timedelta(minutes=m), v) for m, v in [(0, 2.0), (1, 3.0), (2, None), (3, 4.0), (11, 5.0)]]
    df = readings_df(spark, rows, ["P1"])
    out = resample.resample_measures(df, ["P1"], "5 minutes", ["min", "add", "prod", "var", "ohlc", "median"]).orderBy("bin_start").collect()
    assert [r["bin_start"] for r in out] == [day, day + dt.timedelta(minutes=5), day + dt.timedelta(minutes=10)]
    first = out[0]
    assert (first["P1_min"], first["P1_add"], first["P1_prod"], first["P1_median"]) == (2.0, 9.0, 24.0, 3.0)
    assert first["P1_var"] == pytest.approx(1.0)
    assert (first["P1_open"], first["P1_high"], first["P1_low"], first["P1_close"]) == (2.0, 4.0, 2.0, 4.0)
    assert out[1]["P1_add"] is None and out[1]["P1_prod"] is None
    with pytest.raises(ValueError):
        resample.resample_measures(df, ["P1"], how=["ohlcv"])
