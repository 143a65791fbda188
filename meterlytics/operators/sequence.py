"""Order-dependent work on long per-meter series without putting a meter in one task.

A window over ``partitionBy("meter_id")`` sends a meter's whole history to one task; one
meter may hold a large share of the fleet's rows.  Instead each meter's series is cut into
time chunks (``chunk_us`` wide) and the window runs per ``(meter_id, chunk)``.  What a chunk
needs from before it -- the last few rows for lags, the last value for a fill, its global
row offset -- is computed from small per-chunk tables and joined back on
``(meter_id, chunk)``, the key the big side is already partitioned by, so the readings are
shuffled once.

The per-chunk side tables have one row per meter-chunk (times the lag depth), so they grow
with the time span covered, not with the sampling density.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlytics.functions.columns import MICROS_PER_HOUR, micros

CHUNK = "_chunk"
RANK = "_rank"
COUNT = "_n"
OFFSET = "_offset"
IDX = "_idx"
HALO = "_halo"
J = "_j"

WIDTH = "_width"
# Rows a chunk should hold when widths adapt to each meter's density.
TARGET_CHUNK_ROWS = 50_000
MIN_CHUNK_US = 60 * 1_000_000

# Shares that a key's rows are dealt into where they look up a value of their key.
SHARES = 16

WindowCols = Callable[[Window], dict[str, Column]]


def join_by_shares(rows: DataFrame, per_key: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """``rows`` with the columns of ``per_key``, which has one small row per key.

    A key's rows are dealt into ``SHARES`` shares by a hash of ``by``, and each share meets its own copy of the
    key's row. So a key with most of the rows is spread over tasks, also where ``per_key`` is too big to broadcast.
    """
    copies = per_key.withColumn("_share", F.explode(F.sequence(*[F.lit(n).cast("long") for n in (0, SHARES - 1)])))
    return rows.withColumn("_share", F.pmod(F.xxhash64(*by), F.lit(SHARES))).join(copies, [*keys, "_share"]).drop("_share")


def chunk_window(keys: Sequence[str], order: Sequence[Column]):
    return Window.partitionBy(*keys, CHUNK).orderBy(*order)


def chunk_widths(df: DataFrame, keys: Sequence[str], time_col: str = "ts", target_rows: int = TARGET_CHUNK_ROWS) -> DataFrame:
    """Per key, a chunk width in microseconds (a power of two) that gives about
    ``target_rows`` rows per chunk where the key's rows are.

    Density is counted in hours that hold rows, each weighted by its rows, so a stray timestamp
    years away or a long outage doesn't widen the chunks.
    """
    hour = F.floor(micros(time_col) / F.lit(MICROS_PER_HOUR))
    hours = df.groupBy(*keys, hour.alias("_hour")).agg(F.count(F.lit(1)).cast("double").alias("_rows"))
    density = F.sum(F.col("_rows") * F.col("_rows")) / F.sum("_rows")
    raw = F.greatest(F.lit(float(MIN_CHUNK_US)), F.lit(float(MICROS_PER_HOUR * max(target_rows, 1))) / density)
    return hours.groupBy(*keys).agg(F.pow(F.lit(2.0), F.ceil(F.log2(raw))).cast("long").alias(WIDTH))


def with_chunk(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str = "ts",
    chunk_us: int | None = None,
    target_rows: int = TARGET_CHUNK_ROWS,
    keep_width: bool = False,
) -> DataFrame:
    """Add the chunk number ``_chunk = floor(t / width)`` (and ``_width`` if asked).

    With ``chunk_us`` the width is fixed; otherwise it adapts to each key's density.  A
    frame that already carries a chunk number keeps it.  The width is dropped by default so
    every branch of a plan shuffles the same columns and Spark reuses one exchange.
    """
    if CHUNK in df.columns:
        return df
    if WIDTH in df.columns and chunk_us is None:
        # A width measured on a coarser key still bounds the rows per chunk of a subset.
        d = df
    elif chunk_us is not None:
        d = df.withColumn(WIDTH, F.lit(chunk_us).cast("long"))
    else:
        # One small row per key; Spark broadcasts it while its size allows.
        d = join_by_shares(df, chunk_widths(df, keys, time_col, target_rows), keys, [time_col])
    # Never NULL, so Spark infers no extra not-null filter for joins on the chunk in some
    # branches only; identical branches then share one shuffle of the rows.
    looked_up = WIDTH not in df.columns and chunk_us is None
    d = d.withColumn(CHUNK, F.coalesce(F.floor(micros(time_col) / F.col(WIDTH)), F.lit(0).cast("long")))
    d = d if keep_width else d.drop(WIDTH)
    # Without this, windows over a chunk would keep the layout of the lookup, which groups by key alone.
    return d.repartition(*keys, CHUNK) if looked_up else d


def chunked(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    time_col: str = "ts",
    chunk_us: int | None = None,
    window_cols: WindowCols | None = None,
    target_rows: int = TARGET_CHUNK_ROWS,
    keep_width: bool = False,
) -> DataFrame:
    """Add the chunk number, the 1-based rank inside the chunk and the chunk's row count.

    ``order`` must start with ``time_col`` ascending so chunks are contiguous in the order.
    ``window_cols`` may add further window expressions over the same chunk window; they are
    computed in the same pass.
    """
    d = with_chunk(df, keys, time_col, chunk_us, target_rows, keep_width)
    w = chunk_window(keys, order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cols = {RANK: F.row_number().over(w), COUNT: F.count(F.lit(1)).over(whole)}
    if window_cols:
        cols.update(window_cols(w))
    return d.withColumns(cols)


def chunk_offsets(d: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per meter-chunk: its row count and the number of the meter's rows before it."""
    # The chunk's last row, not its first: a filter on row_number() == 1 would make Spark
    # plan a separate group-limited scan instead of sharing the window's shuffle.
    chunks = d.filter(F.col(RANK) == F.col(COUNT)).select(*keys, CHUNK, COUNT)
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    return chunks.withColumn(OFFSET, F.coalesce(F.sum(COUNT).over(before), F.lit(0)).cast("long"))


def halo_rows(
    d: DataFrame, offsets: DataFrame, keys: Sequence[str], carry: Sequence[str], depth: int
) -> DataFrame:
    """For every chunk, the ``depth`` rows of the same meter just before it.

    ``_j`` = 1 is the row immediately before the chunk.  Such a row is always among the last
    ``depth`` rows of its own chunk, so only chunk tails are looked at.
    """
    tails = (
        d.filter(F.col(RANK) > F.col(COUNT) - F.lit(depth))
        .select(*keys, CHUNK, RANK, *carry)
        .join(offsets.select(*keys, CHUNK, OFFSET), [*keys, CHUNK])
        .select(*keys, (F.col(OFFSET) + F.col(RANK) - 1).alias("_target"), *carry)
    )
    needs = (
        offsets.select(*keys, CHUNK, OFFSET, F.explode(F.sequence(F.lit(1), F.lit(depth))).alias(J))
        .withColumn("_target", F.col(OFFSET) - F.col(J))
        .filter(F.col("_target") >= 0)
        .select(*keys, CHUNK, J, "_target")
    )
    return needs.join(tails, [*keys, "_target"]).drop("_target")


def attach_halo(
    d: DataFrame,
    offsets: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str],
    depth: int,
    with_index: bool = False,
) -> DataFrame:
    """Give the first ``depth`` rows of each chunk a map ``_j -> struct(carry)`` of earlier rows.

    Later rows get a NULL map; they find everything they need inside their own chunk.
    Both branches join small tables on the chunk key, so the big side is not reshuffled.
    """
    halo = (
        halo_rows(d, offsets, keys, carry, depth)
        .groupBy(*keys, CHUNK)
        .agg(F.map_from_entries(F.collect_list(F.struct(J, F.struct(*carry)))).alias(HALO))
    )
    side = offsets.select(*keys, CHUNK, OFFSET).join(halo, [*keys, CHUNK], "left")
    heads = d.filter(F.col(RANK) <= depth).join(side, [*keys, CHUNK], "left")
    map_type = halo.schema[HALO].dataType
    rest = d.filter(F.col(RANK) > depth)
    if with_index:
        rest = rest.join(offsets.select(*keys, CHUNK, OFFSET), [*keys, CHUNK])
    else:
        heads = heads.drop(OFFSET)
    rest = rest.withColumn(HALO, F.lit(None).cast(map_type))
    out = heads.unionByName(rest)
    if with_index:
        out = out.withColumn(IDX, F.col(OFFSET) + F.col(RANK) - 1).drop(OFFSET)
    return out


def attach_index(d: DataFrame, offsets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_idx``, the 0-based position of the row in its meter's whole series."""
    return (
        d.join(offsets.select(*keys, CHUNK, OFFSET), [*keys, CHUNK])
        .withColumn(IDX, F.col(OFFSET) + F.col(RANK) - 1)
        .drop(OFFSET)
    )


def halo_value(j: Column, field: str) -> Column:
    """Field of the earlier row ``j`` places before the chunk start (NULL if none)."""
    return F.try_element_at(F.col(HALO), j.cast("int")).getField(field)


def with_lags(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
    max_lag: int,
    time_col: str = "ts",
    chunk_us: int | None = None,
    same: str | None = None,
    target_rows: int = TARGET_CHUNK_ROWS,
) -> DataFrame:
    """Add ``{v}_lag{L}`` for L in 1..max_lag: ``v`` at the row L places earlier in the order.

    NULL when the meter has no such row.  With ``same``, a lag is NULL unless the earlier row
    has the same value of that column (for example steps that must not cross midnight).
    """
    carry = list(values) + ([same] if same else [])

    def lags(w):
        return {f"_in_{v}_{lag}": F.lag(v, lag).over(w) for v in carry for lag in range(1, max_lag + 1)}

    d = chunked(df, keys, order, time_col, chunk_us, lags, target_rows)
    offsets = chunk_offsets(d, keys)
    d = attach_halo(d, offsets, keys, carry, max_lag)
    cols = {}
    for lag in range(1, max_lag + 1):
        back = F.lit(lag) - F.col(RANK) + 1
        inside = F.col(RANK) > lag
        got = {
            v: F.when(inside, F.col(f"_in_{v}_{lag}")).otherwise(halo_value(back, v)) for v in carry
        }
        for v in values:
            val = got[v]
            if same:
                val = F.when(got[same] == F.col(same), val)
            cols[f"{v}_lag{lag}"] = val
    d = d.withColumns(cols)
    return d.drop(*[f"_in_{v}_{lag}" for v in carry for lag in range(1, max_lag + 1)], HALO, WIDTH)


def with_trailing_mean(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: str,
    rows: int,
    out: str,
    time_col: str = "ts",
    chunk_us: int | None = None,
    target_rows: int = TARGET_CHUNK_ROWS,
) -> DataFrame:
    """Mean of ``value`` over the row and the ``rows - 1`` before it.

    NULL unless all those rows exist and every value is non-NULL.
    """
    frame_lo = -(rows - 1)

    def frame(w):
        f = w.rowsBetween(frame_lo, 0)
        return {
            "_in_sum": F.sum(value).over(f),
            "_in_valid": F.count(value).over(f),
        }

    d = chunked(df, keys, order, time_col, chunk_us, frame, target_rows)
    if rows > 1:
        offsets = chunk_offsets(d, keys)
        d = attach_halo(d, offsets, keys, [value], rows - 1)
        need = F.lit(rows) - F.col(RANK)
        entries = F.filter(F.map_entries(F.coalesce(F.col(HALO), F.create_map().cast(d.schema[HALO].dataType))),
                           lambda e: e["key"] <= need)
        halo_sum = F.aggregate(entries, F.lit(0.0), lambda acc, e: acc + F.coalesce(e["value"][value], F.lit(0.0)))
        halo_valid = F.size(F.filter(entries, lambda e: e["value"][value].isNotNull()))
        halo_rows_ = F.size(entries)
        total_rows = F.least(F.col(RANK), F.lit(rows)) + halo_rows_
        total_valid = F.col("_in_valid") + halo_valid
        total_sum = F.coalesce(F.col("_in_sum"), F.lit(0.0)) + halo_sum
        d = d.withColumn(
            out,
            F.when((total_rows == rows) & (total_valid == rows), total_sum / F.lit(float(rows))),
        ).drop(HALO)
    else:
        d = d.withColumn(out, F.col(value))
    return d.drop("_in_sum", "_in_valid", WIDTH)


def with_forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    fills: dict[str, str],
    time_col: str = "ts",
    chunk_us: int | None = None,
    present: str | None = None,
    target_rows: int = TARGET_CHUNK_ROWS,
) -> DataFrame:
    """For each ``out -> src`` in ``fills``: ``src`` of the latest row at or before this one
    (in the order) where ``present`` is true (default: where the first source is non-NULL).
    """
    srcs = list(fills.values())
    flag = F.col(present) if present else F.col(srcs[0]).isNotNull()
    d0 = df.withColumn("_has", flag)
    carry_struct = F.struct(*[F.col(s).alias(s) for s in srcs])

    def fill(w):
        upto = w.rowsBetween(Window.unboundedPreceding, 0)
        return {"_in_last": F.last(F.when(F.col("_has"), carry_struct), ignorenulls=True).over(upto)}

    d = chunked(d0, keys, order, time_col, chunk_us, fill, target_rows)
    ends = d.filter(F.col(RANK) == F.col(COUNT)).select(*keys, CHUNK, F.col("_in_last").alias("_end"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.withColumn("_carry", F.last("_end", ignorenulls=True).over(before)).select(*keys, CHUNK, "_carry")
    d = d.join(carry, [*keys, CHUNK], "left")
    got = F.coalesce(F.col("_in_last"), F.col("_carry"))
    d = d.withColumns({o: got.getField(s) for o, s in fills.items()})
    return d.drop("_in_last", "_carry", "_has", WIDTH)
