"""Groups of meters by their typical day; readings are made up."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from meterlytics.operators.profiles import hourly_profiles, load_profile_groups

SCHEMA = "meter_id string, ts timestamp, PSYS double"


def test_groups_of_similar_days(spark):
    rng = random.Random(1)
    rows = []
    for meter in range(24):
        for day in range(2):
            for hour in range(24):
                if (meter, hour) != (5, 3):  # an hour without values
                    power = 1000.0 * (hour % 8 == meter % 4 * 2) + rng.uniform(0, 50) + 5 * (hour == meter)
                    rows.append((f"M{meter}", dt.datetime(2025, 1, 1 + day, hour, 30), power))
    rows += [("none", dt.datetime(2025, 1, 1), None), ("none", dt.datetime(2025, 1, 1), float("nan"))]
    readings = spark.createDataFrame(rows, SCHEMA)
    profile = {r["meter_id"]: np.array(r["profile"]) for r in hourly_profiles(readings).collect()}
    others = [np.mean([p for m, t, p in rows if m == "M5" and t.hour == h]) for h in range(24) if h != 3]
    assert len(profile) == 24 and np.isclose(profile["M5"][3], np.mean(others))
    got = {r["meter_id"]: r for r in load_profile_groups(readings).collect()}
    groups = {g: [m for m in got if got[m]["group_no"] == g] for g in range(1, 5)}
    assert sorted(sorted(int(m[1:]) % 4 for m in g) for g in groups.values()) == [[k] * 6 for k in range(4)]
    for g in groups.values():
        centre = np.mean([profile[m] for m in g], axis=0)
        for m in g:
            assert np.isclose(got[m]["distance"], np.linalg.norm(profile[m] - centre)) and got[m]["peak_hour"] == profile[m].argmax()
    assert load_profile_groups(readings.filter("meter_id = 'none'")).count() == 0
    assert {r["distance"] for r in load_profile_groups(readings.filter("meter_id in ('M1', 'M2')")).collect()} == {0.0}
