"""Operators against direct pandas / NumPy computations on the stored test tables.

The chunked sequence operators are also run with very narrow chunks, so that lags, fills
and halos must cross many chunk boundaries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterlytics.functions.columns import MICROS_PER_MINUTE
from meterlytics.operators import distributions, quality
from meterlytics.operators.distributions import exact_quantiles, value_order
from meterlytics.operators.sequence import with_forward_fill, with_lags, with_trailing_mean
from meterlytics.operators.smoothing import ewma
from meterlytics.operators.spectral import power_spectrum, spectrogram
from meterlytics.sources.tables import read_readings


@pytest.fixture(scope="module")
def readings(spark, odd):
    return read_readings(spark, odd)


@pytest.fixture(scope="module")
def series(readings):
    """PSYS per meter in the operators' order: by ts, ties by value with NULL first."""
    pdf = readings.select("meter_id", "ts", F.nanvl("PSYS", F.lit(None).cast("double")).alias("x")).toPandas()
    pdf["_null"] = pdf["x"].isna()
    pdf = pdf.sort_values(["meter_id", "ts", "_null", "x"], ascending=[True, True, False, True], kind="mergesort")
    return pdf.drop(columns="_null").reset_index(drop=True)


def keyed(pdf, cols):
    return pdf.sort_values(["meter_id", "ts"] + cols, kind="mergesort", na_position="first").reset_index(drop=True)


@pytest.mark.parametrize("chunk_us,target_rows", [(None, 50_000), (None, 7), (60 * MICROS_PER_MINUTE, 0), (2 * MICROS_PER_MINUTE, 0)])
def test_lags_match_shift(spark, readings, series, chunk_us, target_rows):
    base = readings.select("meter_id", "ts", F.nanvl("PSYS", F.lit(None).cast("double")).alias("x"))
    got = with_lags(base, ["meter_id"], value_order("x"), ["x"], 4, chunk_us=chunk_us, target_rows=target_rows).select(
        "meter_id", "ts", "x", *[f"x_lag{i}" for i in range(1, 5)]
    ).toPandas()
    want = series.copy()
    for i in range(1, 5):
        want[f"x_lag{i}"] = want.groupby("meter_id")["x"].shift(i)
    got = keyed(got, ["x", "x_lag1", "x_lag2", "x_lag3", "x_lag4"])
    want = keyed(want, ["x", "x_lag1", "x_lag2", "x_lag3", "x_lag4"])
    pd.testing.assert_frame_equal(got[want.columns], want, check_dtype=False)


@pytest.mark.parametrize("chunk_us", [60 * MICROS_PER_MINUTE, 3 * MICROS_PER_MINUTE])
def test_trailing_mean_matches_pandas(spark, readings, series, chunk_us):
    base = readings.select("meter_id", "ts", F.nanvl("PSYS", F.lit(None).cast("double")).alias("x"))
    got = with_trailing_mean(base, ["meter_id"], value_order("x"), "x", 7, "m", chunk_us=chunk_us).select("meter_id", "ts", "x", "m").toPandas()
    want = series.copy()
    want["m"] = want.groupby("meter_id")["x"].transform(lambda s: s.rolling(7, min_periods=7).mean())
    got, want = keyed(got, ["x", "m"]), keyed(want, ["x", "m"])
    np.testing.assert_allclose(got["m"].to_numpy(dtype=float), want["m"].to_numpy(dtype=float), rtol=1e-9, equal_nan=True)


def test_forward_fill_matches_pandas(spark, readings, series):
    base = readings.select("meter_id", "ts", F.nanvl("PSYS", F.lit(None).cast("double")).alias("x"))
    got = with_forward_fill(base, ["meter_id"], value_order("x"), {"f": "x"}, chunk_us=2 * MICROS_PER_MINUTE).select("meter_id", "ts", "x", "f").toPandas()
    want = series.copy()
    want["f"] = want.groupby("meter_id")["x"].ffill()
    got, want = keyed(got, ["x", "f"]), keyed(want, ["x", "f"])
    np.testing.assert_allclose(got["f"].to_numpy(dtype=float), want["f"].to_numpy(dtype=float), equal_nan=True)


def test_ewma_matches_pandas(spark, readings, series):
    got = keyed(ewma(readings, "PSYS", span=20).toPandas(), ["PSYS", "ewma"])
    want = series.rename(columns={"x": "PSYS"}).copy()
    want["ewma"] = want.groupby("meter_id")["PSYS"].transform(lambda s: s.ewm(span=20, adjust=True, ignore_na=False).mean())
    want = keyed(want, ["PSYS", "ewma"])
    np.testing.assert_allclose(got["ewma"].to_numpy(dtype=float), want["ewma"].to_numpy(dtype=float), rtol=1e-9, equal_nan=True)


def test_ewma_long_null_run(spark):
    import datetime as dt

    t0 = dt.datetime(2025, 1, 1)
    vals = [5.0, 7.0] + [None] * 700 + [1.0]
    rows = [("M", t0 + dt.timedelta(seconds=5 * i), v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "meter_id string, ts timestamp, PSYS double")
    got = ewma(df, "PSYS", span=20).orderBy("ts").toPandas()["ewma"].to_numpy(dtype=float)
    want = pd.Series(vals, dtype=float).ewm(span=20, adjust=True, ignore_na=False).mean().to_numpy()
    np.testing.assert_allclose(got, want, rtol=1e-9)


def throttle_loop(times: np.ndarray, gap: float) -> list:
    out = []
    last = None
    for t in times:
        if last is None or t >= last + gap:
            if not out or out[-1] != t:
                out.append(t)
                last = t
    return out


@pytest.mark.parametrize("group_values", [1 << 18, 64])
def test_power_spectrum_matches_numpy(spark, readings, series, group_values):
    got = power_spectrum(readings, "PSYS", 5.0, group_values=group_values).toPandas()
    for meter, grp in series.dropna(subset=["x"]).groupby("meter_id"):
        x = grp["x"].to_numpy()
        want = np.abs(np.fft.fft(x)) ** 2
        g = got[got["meter_id"] == meter].sort_values("k")
        assert len(g) == len(x)
        np.testing.assert_allclose(g["power"].to_numpy(), want, atol=1e-6 * want.max())
        np.testing.assert_allclose(g["freq_hz"].to_numpy(), np.fft.fftfreq(len(x), 5.0), atol=1e-12)


def test_spectrogram_matches_numpy(spark, readings, series):
    nfft, overlap, fs = 64, 8, 12.0
    got = spectrogram(readings, "PSYS", nfft=nfft, fs=fs, overlap=overlap).toPandas()
    h = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(nfft) / (nfft - 1))
    step = nfft - overlap
    checked = 0
    for meter, grp in series.dropna(subset=["x"]).groupby("meter_id"):
        x = grp["x"].to_numpy()
        g = got[got["meter_id"] == meter]
        segs = (len(x) - nfft) // step + 1 if len(x) >= nfft else 0
        assert g["segment"].nunique() == segs
        for s in range(segs):
            spec = np.abs(np.fft.rfft(h * x[s * step:s * step + nfft])) ** 2 / (fs * np.sum(h * h))
            spec[1:nfft // 2] *= 2
            gs = g[g["segment"] == s].sort_values("k")
            np.testing.assert_allclose(gs["psd"].to_numpy(), spec, atol=1e-6 * spec.max())
            checked += 1
    assert checked > 0


def test_quantiles_of_repeated_values(spark):
    long = spark.range(200_000).select(F.lit("a").alias("key"), F.when(F.col("id") % 4 == 0, F.col("id") % 3).otherwise(7).cast("double").alias("v"))
    got = exact_quantiles(long, ["key"], "v", [0.1, 0.25, 0.5, 1.0]).first()["_q"]
    np.testing.assert_allclose(got, np.quantile(long.toPandas()["v"], [0.1, 0.25, 0.5, 1.0]))


def test_exact_quantiles_match_numpy(spark, readings):
    long = readings.select("meter_id", F.nanvl("V1N", F.lit(None).cast("double")).alias("v"))
    got = exact_quantiles(long, ["meter_id"], "v", [0.0, 0.25, 0.5, 0.9, 1.0], accuracy=50).toPandas()
    pdf = long.toPandas().dropna()
    for _, row in got.iterrows():
        vals = pdf[pdf["meter_id"] == row["meter_id"]]["v"].to_numpy()
        want = np.quantile(vals, [0.0, 0.25, 0.5, 0.9, 1.0])
        assert row["_n"] == len(vals)
        np.testing.assert_allclose(np.array(row["_q"], dtype=float), want, rtol=1e-12)


def test_results_do_not_depend_on_partitioning(spark, readings):
    a = distributions.step_histogram(readings).toPandas().sort_values(["meter_id", "bin"]).reset_index(drop=True)
    b = distributions.step_histogram(readings.repartition(13, "ts")).toPandas().sort_values(["meter_id", "bin"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)
    c = quality.duplicate_readings(readings.repartition(3)).toPandas().sort_values("meter_id").reset_index(drop=True)
    d = quality.duplicate_readings(readings).toPandas().sort_values("meter_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(c, d)


def parse_by_hand(path: str, content: str):
    """Split one log file line by line in plain Python, following the stated rules."""
    import datetime as dt
    import re

    number = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    skip = {"SN", "Date", "Time", "ACTUAL_TARIFF_(EC)", "PRI_S(EC)_VALUE_(EC)"}
    if content.startswith("\ufeff"):
        content = content[1:]
    lines = content.split("\n")
    header = [h.strip() for h in lines[0].rstrip("\r").split(";")]
    name = path.rsplit("/", 1)[-1]
    m = re.search(r"log_([^_]*)_", name)
    from_name = m.group(1) if m and m.group(1) else None
    rows, rejected = [], []
    for i, raw in enumerate(lines[1:], start=2):
        line = raw[:-1] if raw.endswith("\r") else raw
        if line == "":
            continue
        fields = [f.strip() for f in line.split(";")]
        reason = None
        if i == len(lines):
            reason = "incomplete"
        elif len(fields) != len(header):
            reason = "field_count"
        else:
            rec = dict(zip(header, fields))
            try:
                d, mo, y = (int(x) for x in rec["Date"].split("/"))
                hh, mi, ss = (int(x) for x in rec["Time"].split(":"))
                ts = dt.datetime(y, mo, d, hh, mi, ss)
            except (KeyError, ValueError):
                reason = "timestamp"
        if reason:
            rejected.append((path, i, reason, line))
            continue
        meter = rec["SN"] if "SN" in header else from_name
        for h, f in zip(header, fields):
            if h in skip:
                continue
            value = float(f) if number.match(f) else None
            rows.append((path, i, meter, ts, "kWhSYS_exp" if h == "kWh SYS_exp" else h, value))
    return rows, rejected


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_log_parsing_matches_hand_parser(spark, tables):
    from meterlytics.sources.logs import parse_log_files, rejected_log_lines
    from meterlytics.sources.tables import read_table
    from tests.conftest import data_dir

    logs = read_table(spark, str(data_dir() / tables), "log_files")
    want_rows, want_rejected = [], []
    for r in logs.select("path", "content").collect():
        rows, rejected = parse_by_hand(r["path"], r["content"])
        want_rows += rows
        want_rejected += rejected
    got_rows = [tuple(r) for r in parse_log_files(logs).collect()]
    key = lambda t: (t[0], t[1], t[4])
    assert sorted(got_rows, key=key) == sorted(want_rows, key=key)
    got_rejected = sorted(tuple(r) for r in rejected_log_lines(logs).collect())
    assert got_rejected == sorted(want_rejected)


def check_by_hand(payload: str):
    """Reject reason and parameters of one XML document, read with ElementTree."""
    import datetime as dt
    import re
    import xml.etree.ElementTree as ET

    try:
        root = ET.fromstring(payload)
    except ET.ParseError:
        return "malformed", None, None, []
    found = {child.tag: (child.text or "").strip() for child in root}
    if not all(k in found for k in ("sn", "paracnt", "datet")):
        return "missing_field", None, None, []
    if found["paracnt"] != "167":
        return "paracnt", None, None, []
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})", found["datet"])
    try:
        d, mo, y, hh, mi, ss = (int(x) for x in m.groups())
        device_ts = dt.datetime(y, mo, d, hh, mi, ss)
    except (AttributeError, ValueError):
        return "datet", None, None, []
    params = [(int(tag[5:]), text) for tag, text in found.items() if re.fullmatch(r"param\d+", tag) and int(tag[5:]) < 167]
    return None, found["sn"], device_ts, params


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_xml_checks_match_elementtree(spark, tables):
    from meterlytics.sources.tables import read_table
    from meterlytics.sources.xml import parse_xml_snapshots, validate_xml_snapshots
    from tests.conftest import data_dir

    docs = read_table(spark, str(data_dir() / tables), "xml_snapshots")
    want_reasons, want_params = [], []
    for r in docs.collect():
        reason, serial, device_ts, params = check_by_hand(r["payload"])
        want_reasons.append((r["meter_id"], r["ts"], reason))
        want_params += [(r["meter_id"], r["ts"], serial, device_ts, n, text) for n, text in params]
    got_reasons = [tuple(x) for x in validate_xml_snapshots(docs).collect()]
    key = lambda t: tuple("" if v is None else str(v) for v in t)
    assert sorted(got_reasons, key=key) == sorted(want_reasons, key=key)
    got_params = [tuple(x) for x in parse_xml_snapshots(docs).collect()]
    assert sorted(got_params, key=key) == sorted(want_params, key=key)


def _fixed3_ok(text: str, x) -> bool:
    """``text`` is ``x`` with three decimals; at an exact tie either neighbour is right."""
    if x is None or (isinstance(x, float) and np.isnan(x)):
        return text == ""
    if text == f"{x:.3f}":
        return True
    scaled = abs(x) * 1000
    tie = abs(scaled - np.floor(scaled) - 0.5) < 1e-6
    return tie and abs(float(text) - x) <= 0.0005 + 1e-9


def test_log_lines_match_python_formatting(spark, readings):
    from meterlytics.functions.columns import clean
    from meterlytics.operators.formatting import csv_line, plain_line

    cols = [clean(m) for m in ("P1", "P2", "P3")]
    rows = readings.select(
        "ts", *[c.alias(m) for c, m in zip(cols, ("P1", "P2", "P3"))],
        csv_line(F.col("ts"), cols).alias("csv"), plain_line(F.col("ts"), cols).alias("plain"),
    ).toPandas()
    for _, r in rows.iterrows():
        vals = [None if pd.isna(r[m]) else float(r[m]) for m in ("P1", "P2", "P3")]
        parts = r["csv"].split(";")
        assert parts[:2] == [r["ts"].strftime("%d/%m/%Y"), r["ts"].strftime("%H:%M:%S")]
        assert all(_fixed3_ok(t, v) for t, v in zip(parts[2:], vals)), (r["csv"], vals)
        fields = r["plain"].split(" ")
        assert fields[0] == r["ts"].strftime("%Y-%m-%dT%H:%M:%S")
        assert all(t == "nan" if v is None else _fixed3_ok(t, v) for t, v in zip(fields[1:], vals)), (r["plain"], vals)
