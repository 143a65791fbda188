"""Appliance runs against a plain version; readings are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

from meterlytics.operators.appliances import appliance_runs

SCHEMA = "meter_id string, ts timestamp, P1 double, P2 double, P3 double"
START = dt.datetime(2025, 1, 1)


def plain_runs(rows: list[tuple], noise: float = 50.0, match: float = 20.0) -> set[tuple]:
    found = set()
    for meter in {r[0] for r in rows}:
        for phase in (1, 2, 3):
            values: dict[dt.datetime, float] = {}
            for r in rows:
                v = r[1 + phase]
                if r[0] == meter and v is not None and not math.isnan(v):
                    values[r[1]] = max(v, values.get(r[1], v))
            times, opened = sorted(values), []
            for before, at in zip(times, times[1:]):
                step = values[at] - values[before]
                if step >= noise:
                    opened.append((at, step))
                elif step <= -noise:
                    fits = [run for run in opened if abs(run[1] + step) <= match]
                    if fits:
                        opened.remove(fits[-1])
                        found.add((meter, phase, fits[-1][0], at, fits[-1][1]))
            found |= {(meter, phase, at, None, step) for at, step in opened}
    return found


def test_nested_runs(spark):
    rows = [("M", START + dt.timedelta(seconds=5 * i), v, None, float("nan")) for i, v in enumerate([100.0, 2100.0, 2220.0, 220.0, 100.0])]
    at = [r[1] for r in rows]
    got = {tuple(r) for r in appliance_runs(spark.createDataFrame(rows + rows[:2], SCHEMA)).collect()}
    assert got == {("M", 1, at[1], at[3], 2000.0), ("M", 1, at[2], at[4], 120.0)}
    assert appliance_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_runs_across_blocks_match_a_plain_version(spark):
    rng = random.Random(5)
    rows = []
    for meter in ("A", "B", "C"):
        for _ in range(700):
            power = [rng.choice([None, float("nan"), 0.0, 60.0, 75.0, 130.0, 1000.0, 1015.0, 1100.0, 2000.0, -300.0]) for _ in range(3)]
            rows.append((meter, START + dt.timedelta(minutes=rng.randrange(60 * 24 * 40)), *power))
    rows += rows[::9] + [(m, t, 500.0, b, c) for m, t, _, b, c in rows[::11]]
    readings = spark.createDataFrame(rows, SCHEMA)
    want = plain_runs(rows)
    assert any(off and (off - on).days > 7 for _, _, on, off, _ in want)
    for days in (1, 7):
        got = [tuple(r) for r in appliance_runs(readings, block_days=days).collect()]
        assert len(got) == len(want) and set(got) == want
