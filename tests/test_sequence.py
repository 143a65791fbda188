"""Chunked series: fresh input on every call, stray timestamps, and exact averages across chunks."""

from __future__ import annotations

import datetime as dt
import re
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterlytics.operators.distributions import describe_measures, diff_series
from meterlytics.operators.select import slice_time
from meterlytics.operators.sequence import CHUNK, join_by_shares, with_chunk
from meterlytics.operators.smoothing import ewma

START = dt.datetime(2025, 1, 1)


def series(meter: str, n: int, step: float = 5.0) -> list[tuple]:
    return [(meter, START + dt.timedelta(seconds=step * i), float(i % 7)) for i in range(n)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "meter_id string, ts timestamp, PSYS double")


def test_new_meter_shows_up(spark, tmp_path):
    path = str(tmp_path / "readings")
    frame(spark, series("A", 100)).write.parquet(path)
    meters = lambda: {r["meter_id"] for r in diff_series(spark.read.parquet(path)).select("meter_id").distinct().collect()}
    assert meters() == {"A"}
    # Written without Spark, as another process would.
    pd.DataFrame(series("B", 100), columns=["meter_id", "ts", "PSYS"]).astype({"ts": "datetime64[us]"}).to_parquet(f"{path}/part-b.parquet")
    assert meters() == {"A", "B"}
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_stray_timestamp_keeps_chunks_small(spark):
    rows = [*series("A", 20_000), ("A", dt.datetime(1970, 1, 2), 0.0)]
    sizes = with_chunk(frame(spark, rows), ["meter_id"], target_rows=1000).groupBy(CHUNK).count().toPandas()["count"]
    assert sizes.max() <= 2100 and sizes.sum() == len(rows)


@pytest.fixture
def no_broadcast(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    for key, value in zip(before, ("-1", "false"), strict=True):
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_heavy_meter_spreads_without_broadcast(spark, no_broadcast):
    rows = frame(spark, [*series("A", 30_000), *series("B", 50)])
    d = with_chunk(rows, ["meter_id"], target_rows=1000)
    chunks = d.filter("meter_id = 'A'").groupBy(F.spark_partition_id().alias("task")).count().toPandas()["count"]
    assert len(chunks) >= 6 and chunks.max() < 15_000
    plan = diff_series(rows)._jdf.queryExecution().executedPlan().toString()
    window = plan.index("Window [")
    assert re.search(r"Exchange hashpartitioning\(([^)]*)\)", plan[window:])[1].split(", ")[1].startswith("_chunk#")


def test_quartiles_of_a_heavy_meter_without_broadcast(spark, no_broadcast):
    rng = np.random.default_rng(2)
    values = np.where(rng.random(20_000) < 0.4, 7.0, rng.normal(size=20_000))
    rows = spark.createDataFrame(pd.DataFrame({"meter_id": "A", "ts": pd.date_range(START, periods=len(values), freq="5s"), "PSYS": values}))
    got = describe_measures(rows, ["PSYS"], []).first()
    assert np.allclose([got["p25"], got["p50"], got["p75"]], np.quantile(values, [0.25, 0.5, 0.75]), rtol=1e-12)
    sketch = rows.groupBy("meter_id").agg(F.max("PSYS").alias("top"))
    shares = join_by_shares(rows, sketch, ["meter_id"], ["ts"]).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert len(shares) >= 4 and shares.sum() == len(values) and shares.max() < 0.6 * len(values)


def test_ewma_across_chunks_and_long_gaps(spark):
    rng = np.random.default_rng(1)
    values = [*rng.normal(size=450), *[None] * 10_000, *rng.normal(size=700), *[None] * 500, 3.0]
    rows = [("M", START + dt.timedelta(seconds=5 * i), None if v is None else float(v)) for i, v in enumerate(values)]
    want = pd.Series(values, dtype=float).ewm(span=200, adjust=True, ignore_na=False).mean().to_numpy()
    for target in (400, 50_000):
        got = ewma(frame(spark, rows), span=200, target_rows=target).orderBy("ts").toPandas()["ewma"].to_numpy(dtype=float)
        np.testing.assert_allclose(got, want, rtol=1e-9)


def test_date_slices_ignore_the_zone_of_the_host(spark, monkeypatch):
    df = spark.sql("select 'A' meter_id, timestamp_seconds(1735689600 + 3600 * id) ts from range(96)")
    try:
        for zone in ("UTC", "Europe/Berlin"):
            monkeypatch.setenv("TZ", zone)
            time.tzset()
            rows = slice_time(df, "2025-01-02", "2025-01-03").selectExpr("string(min(ts)) a", "string(max(ts)) b", "count(*) n").collect()
            assert tuple(rows[0]) == ("2025-01-02 00:00:00", "2025-01-03 23:00:00", 48)
    finally:
        monkeypatch.undo()
        time.tzset()
