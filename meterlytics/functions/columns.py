"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so the
expressions stay inside whole-stage code generation.  Timestamps hold wall-clock time
and are read with the session time zone pinned to UTC (see ``meterlytics.session``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_UNIT_MICROS = {
    "us": 1,
    "microsecond": 1,
    "microseconds": 1,
    "ms": 1000,
    "millisecond": 1000,
    "milliseconds": 1000,
    "s": MICROS_PER_SECOND,
    "sec": MICROS_PER_SECOND,
    "second": MICROS_PER_SECOND,
    "seconds": MICROS_PER_SECOND,
    "min": MICROS_PER_MINUTE,
    "minute": MICROS_PER_MINUTE,
    "minutes": MICROS_PER_MINUTE,
    "h": MICROS_PER_HOUR,
    "hour": MICROS_PER_HOUR,
    "hours": MICROS_PER_HOUR,
    "d": MICROS_PER_DAY,
    "day": MICROS_PER_DAY,
    "days": MICROS_PER_DAY,
}


def duration_micros(width: str | int | float) -> int:
    """Parse ``"5 minutes"``, ``"15min"``, ``"1 hour"`` or a number of seconds into microseconds."""
    if isinstance(width, (int, float)):
        return int(round(width * MICROS_PER_SECOND))
    m = re.fullmatch(r"\s*([0-9]*\.?[0-9]+)\s*([A-Za-z]+)\s*", width)
    if not m or m.group(2).lower() not in _UNIT_MICROS:
        raise ValueError(f"cannot read duration {width!r}")
    return int(round(float(m.group(1)) * _UNIT_MICROS[m.group(2).lower()]))


def day_bin_micros(width: str | int | float) -> int:
    """A bin width that divides a day evenly, so bins aligned to midnight tile every day alike."""
    us = duration_micros(width)
    if us <= 0 or MICROS_PER_DAY % us:
        raise ValueError(f"bin width {width!r} must divide a day")
    return us


def clean(name: str | Column) -> Column:
    """The measure with NaN turned into NULL; Spark's max and avg treat NaN as a value."""
    c = F.col(name) if isinstance(name, str) else name
    return F.nanvl(c, F.lit(None).cast("double"))


def day_of(ts: str | Column = "ts") -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(ts)


def micros(ts: str | Column = "ts") -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def time_of_day_micros(ts: str | Column = "ts") -> Column:
    """Microseconds since midnight."""
    return F.pmod(micros(ts), F.lit(MICROS_PER_DAY))


def bin_start(ts: str | Column, width_us: int) -> Column:
    """Start of the ``[start, start + width)`` bin holding ``ts``, bins aligned to midnight."""
    us = micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us)))


def equal_width_bin(value: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin number ``floor((v - lo) * bins / (hi - lo))`` with ``hi`` itself in the last bin.

    Values outside ``[lo, hi]`` give NULL so callers can drop them.
    """
    raw = F.floor((value - F.lit(float(lo))) * F.lit(float(bins)) / F.lit(float(hi - lo)))
    return F.when(
        (value >= F.lit(float(lo))) & (value <= F.lit(float(hi))),
        F.least(raw, F.lit(bins - 1)).cast("int"),
    )


def fixed3(value: Column) -> Column:
    """A number in fixed notation with exactly three decimals, no grouping; NULL stays NULL
    (``format_string`` alone would write the text ``null``)."""
    return F.when(value.isNotNull(), F.format_string("%.3f", value))


def basename(path: str | Column) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)
