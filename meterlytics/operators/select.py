"""Projections, slices and simple derived columns over wide readings.

Measure names resolve against the measure catalog, a fixed 167-row dimension.  Resolving a
projection needs the catalog's names on the driver to build the column list; that is the
only thing ever collected, and it does not grow with the data.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlytics.functions.columns import MICROS_PER_DAY, MICROS_PER_SECOND, clean, time_of_day_micros
from meterlytics.sources.tables import KEY_COLUMNS, measure_columns

# The catalog spells one counter with a space; the stored column drops it.
CATALOG_TO_COLUMN = {"kWh SYS_exp": "kWhSYS_exp"}


def column_for(csv_code: str) -> str:
    """Readings column name of a catalog ``csv_code``."""
    return CATALOG_TO_COLUMN.get(csv_code, csv_code)


def catalog_column(csv_code_col="csv_code"):
    """Column expression mapping catalog ``csv_code`` to the readings column name."""
    c = F.col(csv_code_col)
    for src, dst in CATALOG_TO_COLUMN.items():
        c = F.when(F.col(csv_code_col) == src, F.lit(dst)).otherwise(c)
    return c


def _catalog_rows(defs: DataFrame, *cols: str) -> list:
    return defs.select("api_no", *cols).orderBy("api_no").collect()


def resolve_measures(defs: DataFrame, names: Sequence[str]) -> list[str]:
    """Resolve each name as ``api_no`` in decimal, else as ``code``, else as ``csv_code``."""
    rows = _catalog_rows(defs, "code", "csv_code")
    by_no = {str(r["api_no"]): r["csv_code"] for r in rows}
    by_code = {r["code"]: r["csv_code"] for r in rows}
    by_csv = {r["csv_code"]: r["csv_code"] for r in rows}
    out = []
    for name in names:
        hit = by_no.get(name) or by_code.get(name) or by_csv.get(name)
        if hit is None:
            raise ValueError(f"unknown measure {name!r}")
        out.append(column_for(hit))
    return out


def select_measures(readings: DataFrame, defs: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """``meter_id``, ``ts`` and the named measures in request order (default: all stored)."""
    cols = measure_columns(readings) if names is None else resolve_measures(defs, names)
    missing = [c for c in cols if c not in readings.columns]
    if missing:
        raise ValueError(f"readings lack measures {missing}")
    return readings.select(*KEY_COLUMNS, *cols)


def _select_where(readings: DataFrame, defs: DataFrame, column: str, value: str) -> DataFrame:
    rows = _catalog_rows(defs.filter(F.col(column) == value), "csv_code")
    cols = [column_for(r["csv_code"]) for r in rows]
    return readings.select(*KEY_COLUMNS, *[c for c in cols if c in readings.columns])


def select_group(readings: DataFrame, defs: DataFrame, group: str = "real_time") -> DataFrame:
    """The measures of one catalog group, in catalog order."""
    return _select_where(readings, defs, "group_name", group)


def select_phase(readings: DataFrame, defs: DataFrame, phase: str = "1") -> DataFrame:
    """The measures of one phase (``1``, ``2``, ``3``, ``12``, ``23``, ``31`` or ``sys``)."""
    return _select_where(readings, defs, "phase", phase)


def _as_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def slice_time(readings: DataFrame, start: str | dt.date, end: str | dt.date | None = None) -> DataFrame:
    """Rows whose calendar date lies in ``[start, end]``, both days whole; one day if no end.

    Written as a half-open range on ``ts`` so Parquet can skip row groups, and repeated on
    ``day`` when the store is partitioned by it.
    """
    first = _as_date(start)
    last = _as_date(end) if end is not None else first
    # Not Python datetimes: those are shifted by the time zone of the machine that plans the query.
    lo, hi = (F.timestamp_micros(F.lit((d - dt.date(1970, 1, 1)).days * MICROS_PER_DAY)) for d in (first, last + dt.timedelta(days=1)))
    cond = (F.col("ts") >= lo) & (F.col("ts") < hi)
    if "day" in readings.columns:
        cond = cond & (F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(last))
    return readings.filter(cond)


def relative_range(name: str, today: str | dt.date) -> tuple[dt.date, dt.date] | None:
    """Resolve a named range against ``today``; None when the text is not a relative name."""
    t = _as_date(today)
    if name == "today":
        return t, t
    if name == "yesterday":
        d = t - dt.timedelta(days=1)
        return d, d
    if name == "dbfyesterday":
        d = t - dt.timedelta(days=2)
        return d, d
    if name == "last_week":
        return t - dt.timedelta(days=7), t
    m = re.fullmatch(r"today([+-])(\d+)", name)
    if m:
        n = int(m.group(2)) * (1 if m.group(1) == "+" else -1)
        d = t + dt.timedelta(days=n)
        return d, d
    return None


def resolve_range(name: str, today: str | dt.date) -> tuple[dt.date, dt.date]:
    """A relative name, a date, or ``start:end``."""
    rel = relative_range(name, today)
    if rel is not None:
        return rel
    if ":" in name:
        a, b = name.split(":", 1)
        return _as_date(a), _as_date(b)
    d = _as_date(name)
    return d, d


def slice_relative(readings: DataFrame, name: str = "last_week", today: str | dt.date | None = None) -> DataFrame:
    """Rows inside a named relative range (``today``, ``today-N``, ``yesterday``, ``last_week``,
    ...) or a date or ``start:end`` range, end day included."""
    start, end = resolve_range(name, today if today is not None else dt.date.today())
    return slice_time(readings, start, end)


def _tod_micros(t: str | dt.time) -> int:
    if isinstance(t, str):
        t = dt.time.fromisoformat(t)
    return ((t.hour * 60 + t.minute) * 60 + t.second) * MICROS_PER_SECOND + t.microsecond


def between_time(readings: DataFrame, start: str | dt.time = "22:00:00", end: str | dt.time = "06:00:00") -> DataFrame:
    """Rows whose time of day is in ``[start, end]``, wrapping past midnight if start > end."""
    a, b = _tod_micros(start), _tod_micros(end)
    tod = time_of_day_micros("ts")
    cond = (tod >= a) & (tod <= b) if a <= b else (tod >= a) | (tod <= b)
    return readings.filter(cond)


def apparent_energy_combined(readings: DataFrame) -> DataFrame:
    """Inductive plus capacitive apparent-energy import counters, per phase and system."""
    phases = ["1", "2", "3", "SYS"]
    return readings.select(
        *KEY_COLUMNS,
        *[(clean(f"kVAh{p}_L_imp") + clean(f"kVAh{p}_C_imp")).alias(f"kVAh{p}_imp") for p in phases],
    )


def derived_units(readings: DataFrame) -> DataFrame:
    """Absolute power factors and kilo-unit system power and import energy."""
    return readings.select(
        *KEY_COLUMNS,
        *[F.abs(clean(c)).alias(f"abs_{c}") for c in ("PF1", "PF2", "PF3", "PFSYS")],
        (clean("PSYS") / 1000.0).alias("PSYS_kw"),
        (clean("kWhSYS_imp") / 1000.0).alias("kWhSYS_imp_kwh"),
    )


def with_units(readings: DataFrame, absolute: Sequence[str] = (), kilo: Sequence[str] = ()) -> DataFrame:
    """``readings`` with ``abs_<measure>`` and ``kilo_<measure>`` (a thousandth) for the named measures that it has."""
    named = {f"abs_{m}": F.abs(clean(m)) for m in absolute if m in readings.columns}
    named |= {f"kilo_{m}": clean(m) / 1000.0 for m in kilo if m in readings.columns}
    return readings.withColumns(named) if named else readings


# Columns a device export carries that are identity or status, not measures.
NON_MEASURES = ("SN", "ACTUAL_TARIFF_(EC)", "PRI_S(EC)_VALUE_(EC)")


def normalize_columns(readings: DataFrame, float32: bool = False) -> DataFrame:
    """Drop identity and status columns, spell every measure as its column name, turn NaN into
    NULL and, with ``float32``, round values to single precision as a float store would."""
    out = []
    for c in readings.columns:
        if c in NON_MEASURES:
            continue
        if c in (*KEY_COLUMNS, "day", "path"):
            out.append(F.col(f"`{c}`"))
            continue
        v = clean(F.col(f"`{c}`"))
        if float32:
            v = v.cast("float").cast("double")
        out.append(v.alias(column_for(c)))
    return readings.select(*out)


def power_series(readings: DataFrame, measures: Sequence[str] = ("P1", "P2", "P3")) -> DataFrame:
    """The full-resolution series in time order per meter (NaN returned as NULL)."""
    return readings.select(*KEY_COLUMNS, *[clean(m).alias(m) for m in measures]).orderBy("meter_id", "ts")


def catalog_columns(defs: DataFrame) -> DataFrame:
    """The catalog with the readings column name of each measure as ``column``."""
    return defs.withColumn("column", catalog_column())


def annotate_long(readings: DataFrame, defs: DataFrame) -> DataFrame:
    """One row per stored value, labelled with its catalog alias and unit."""
    cat = catalog_columns(defs).select(F.col("column").alias("csv_code"), "code", "unit")
    values = measure_columns(readings)
    long = readings.select(*KEY_COLUMNS, *[clean(c).alias(c) for c in values]).unpivot(
        list(KEY_COLUMNS), values, "csv_code", "value"
    )
    # The catalog has 167 rows whatever the data size, so broadcasting it is safe.
    return (
        long.filter(F.col("value").isNotNull())
        .join(F.broadcast(cat), "csv_code")
        .select("meter_id", "ts", "csv_code", "code", "unit", "value")
    )


def measures_present(readings: DataFrame, defs: DataFrame, with_column: bool = False) -> DataFrame:
    """Catalog measures the readings hold, with their count of non-NULL, non-NaN values, and their ``column`` if asked."""
    values = measure_columns(readings)
    counts = readings.agg(*[F.count(clean(c)).alias(c) for c in values]).unpivot(
        [], values, "column", "values"
    )
    cat = catalog_columns(defs)
    return cat.join(F.broadcast(counts), "column").select("api_no", "csv_code", "code", "unit", "values", *["column"] * with_column)

