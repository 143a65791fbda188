"""Decoders for captured Modbus register frames.

A frame is a block of 16-bit words read from ``start_addr``; word ``i`` holds address
``start_addr + i``.  Measure layouts come from the measure catalog (167 rows, broadcast);
device-information fields from the fixed table below.  Decoding is column arithmetic only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlytics.operators.alarms import runs

MAX_WORDS = 255


def frame_reject_reason() -> Column:
    """First reason a frame must be rejected, NULL when valid."""
    return (
        F.when(F.col("function_code") >= 128, F.lit("exception"))
        .when(F.col("requested_words") > MAX_WORDS, F.lit("too_many_words"))
        .when(F.size("words") != F.col("requested_words"), F.lit("word_count"))
    )


def validate_register_frames(frames: DataFrame) -> DataFrame:
    return frames.select("meter_id", "ts", "start_addr", "function_code", frame_reject_reason().alias("reject_reason"))


def valid_frames(frames: DataFrame) -> DataFrame:
    return frames.filter(frame_reject_reason().isNull())


def _covers(addr: Column, n: Column | int) -> Column:
    n = F.lit(n) if isinstance(n, int) else n
    return (addr >= F.col("start_addr")) & (addr + n <= F.col("start_addr") + F.size("words"))


def _word(offset: Column) -> Column:
    """Word at a 0-based position in ``words``, as a long; NULL outside the frame."""
    return F.get("words", offset.cast("int")).cast("long")


def join_words(addr: Column, n: Column) -> Column:
    """Words ``[addr, addr + n)`` joined big-endian into an unsigned long."""
    # Spark may evaluate this for frames that don't cover the address, where a start below 1 is an error.
    start = F.greatest(addr - F.col("start_addr") + 1, F.lit(1))
    part = F.slice(F.col("words"), start.cast("int"), n.cast("int"))
    return F.aggregate(part, F.lit(0).cast("long"), lambda acc, w: acc * 65536 + w.cast("long"))


def decode_int_registers(frames: DataFrame, defs: DataFrame) -> DataFrame:
    """Integer layout: words joined big-endian; if signed, the top bit is the sign
    (sign-magnitude); divided by the catalog divisor."""
    cat = defs.select("api_no", "csv_code", "int_addr", "int_words", "signed", "divisor")
    # The catalog is fixed at 167 rows, so each frame is checked against all of it locally.
    joined = valid_frames(frames).join(F.broadcast(cat), _covers(F.col("int_addr"), F.col("int_words")))
    raw = join_words(F.col("int_addr"), F.col("int_words"))
    top = F.expr("shiftleft(1L, int_words * 16 - 1)")
    negative = F.col("signed") & (F.col("_raw").bitwiseAND(F.col("_top")) != 0)
    magnitude = F.when(negative, F.col("_raw") - F.col("_top")).otherwise(F.col("_raw"))
    value = F.when(negative, -magnitude).otherwise(magnitude).cast("double") / F.col("divisor")
    return (
        joined.withColumns({"_raw": raw, "_top": top})
        .select("meter_id", "ts", "api_no", "csv_code", value.alias("value"))
    )


def binary32(bits: Column) -> Column:
    """An IEEE-754 single given as its 32 bits in a long, exactly as a double; NULL for
    infinities and NaN."""
    sign = F.when(F.shiftright(bits, 31).bitwiseAND(F.lit(1)) == 1, F.lit(-1.0)).otherwise(F.lit(1.0))
    exp = F.shiftright(bits, 23).bitwiseAND(F.lit(0xFF))
    mant = bits.bitwiseAND(F.lit(0x7FFFFF)).cast("double")
    normal = (mant + F.lit(float(1 << 23))) * F.pow(F.lit(2.0), (exp - 150).cast("double"))
    subnormal = mant * F.pow(F.lit(2.0), F.lit(-149.0))
    return F.when(exp == 255, F.lit(None).cast("double")).when(exp == 0, sign * subnormal).otherwise(sign * normal)


def decode_float_registers(frames: DataFrame, defs: DataFrame) -> DataFrame:
    """Float layout: two words, high first, read as an IEEE-754 binary32."""
    cat = defs.filter(F.col("float_addr").isNotNull()).select("api_no", "csv_code", "float_addr")
    joined = valid_frames(frames).join(F.broadcast(cat), _covers(F.col("float_addr"), 2))
    pos = F.col("float_addr") - F.col("start_addr")
    bits = _word(pos) * 65536 + _word(pos + 1)
    return joined.select("meter_id", "ts", "api_no", "csv_code", binary32(bits).alias("value"))


def _chars(addr: int, n: int) -> Column:
    """``n`` words from ``addr`` as text, two characters per word, high byte first."""
    part = F.slice(F.col("words"), (F.lit(addr) - F.col("start_addr") + 1).cast("int"), F.lit(n))
    return F.array_join(
        F.transform(part, lambda w: F.concat(F.char(F.shiftright(w, 8)), F.char(w.bitwiseAND(F.lit(0xFF))))),
        "",
    )


def version_text(word: Column) -> Column:
    """A word's decimal digits with a dot before the last two: 102 is ``1.02``, 5 is ``.5``."""
    s = word.cast("string")
    return F.concat(F.substr(s, F.lit(1), F.length(s) - 2), F.lit("."), F.right(s, F.lit(2)))


# Device-information fields: name, first address, words, and how to read them.
DEVICE_FIELDS = (
    ("serial", 0x500, 5, "text"),
    ("model", 0x505, 1, (3, 6, 8, 10, 12)),
    ("meter_type", 0x506, 1, (0, 1, 2)),
    ("firmware", 0x507, 1, "version"),
    ("hardware", 0x508, 1, "version"),
    ("tariff", 0x50B, 1, (1, 2)),
    ("pri_sec", 0x50C, 1, (0, 1)),
    ("error", 0x50D, 1, (0, 1)),
    ("fsa", 0x511, 1, (0, 1, 2)),
    ("wiring", 0x512, 1, (1, 2, 3)),
    ("m_serial", 0x518, 5, "text"),
    ("m_firmware", 0x51F, 1, "version"),
    ("m_hardware", 0x520, 1, "version"),
)


def _field_value(addr: int, n: int, kind) -> Column:
    if kind == "text":
        return _chars(addr, n)
    word = _word(F.lit(addr) - F.col("start_addr"))
    if kind == "version":
        return version_text(word)
    v = word.cast("int")
    return F.when(v.isin(*kind), v).cast("string")


def decode_device_info(frames: DataFrame) -> DataFrame:
    """One row per ``(meter_id, ts)`` with a valid frame covering any device field; each field
    from any valid frame of that poll that covers it wholly. An unknown code is NULL."""
    fields = []
    for name, addr, n, kind in DEVICE_FIELDS:
        fields.append(
            F.struct(
                F.lit(name).alias("field"),
                _covers(F.lit(addr), n).alias("covered"),
                F.when(_covers(F.lit(addr), n), _field_value(addr, n, kind)).alias("value"),
            )
        )
    long = valid_frames(frames).select("meter_id", "ts", F.inline(F.array(*fields))).filter("covered")
    wide = long.groupBy("meter_id", "ts").agg(
        *[F.max(F.when(F.col("field") == name, F.col("value"))).alias(name) for name, *_ in DEVICE_FIELDS]
    )
    ints = {name for name, _, _, kind in DEVICE_FIELDS if isinstance(kind, tuple)}
    return wide.select(
        "meter_id",
        "ts",
        *[F.col(name).cast("int").alias(name) if name in ints else F.col(name) for name, *_ in DEVICE_FIELDS],
    )


PARTIAL_STATUS_ADDR = 0x517


def decode_partial_status(frames: DataFrame, defs: DataFrame) -> DataFrame:
    """The partial-counter status word as one flag per partial counter: bit k (least
    significant first) belongs to the k-th partial counter in catalog order."""
    addr = F.lit(PARTIAL_STATUS_ADDR)
    words = (
        valid_frames(frames)
        .filter(_covers(addr, 1))
        .select("meter_id", "ts", _word(addr - F.col("start_addr")).alias("_w"))
        .groupBy("meter_id", "ts")
        .agg(F.max("_w").alias("_w"))
    )
    partial = defs.filter(F.col("group_name") == "partial").select(
        "csv_code", (F.row_number().over(Window.orderBy("api_no")) - 1).alias("_k")
    )
    bits = words.select("meter_id", "ts", "_w", F.explode(F.sequence(F.lit(0), F.lit(15))).alias("_k"))
    # Ten catalog rows: broadcast.
    return bits.join(F.broadcast(partial), "_k").select(
        "meter_id", "ts", "csv_code", (F.expr("shiftright(_w, _k) & 1") == 1).alias("running")
    )


def device_info_history(frames: DataFrame) -> DataFrame:
    """Runs of consecutive device-information captures reporting the same firmware."""
    info = decode_device_info(frames).filter(F.col("firmware").isNotNull()).select("meter_id", "ts", "firmware")
    labelled = runs(info, ["meter_id"], "firmware", [F.col("ts")])
    return labelled.groupBy("meter_id", "firmware", "_run").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("captures")
    ).drop("_run")


def assemble_snapshots(values: DataFrame, defs: DataFrame) -> DataFrame:
    """Merge decoded values ``(meter_id, ts, api_no, csv_code, value)`` of each poll into one
    wide readings row: ``meter_id``, ``ts`` and one column per catalog measure, in catalog
    order (NULL when the poll did not read it).  A measure read twice in one poll keeps its
    largest value.  The column list comes from the 167-row catalog, not from the data."""
    from meterlytics.operators.select import column_for

    names = [r["csv_code"] for r in defs.select("api_no", "csv_code").orderBy("api_no").collect()]
    wide = values.groupBy("meter_id", "ts").pivot("csv_code", names).agg(F.max("value"))
    return wide.select("meter_id", "ts", *[F.col(f"`{n}`").alias(column_for(n)) for n in names])


def assemble_register_snapshots(frames: DataFrame, defs: DataFrame) -> DataFrame:
    """One wide readings row per meter and poll from its integer- and float-layout frames."""
    values = decode_int_registers(frames, defs).unionByName(decode_float_registers(frames, defs))
    return assemble_snapshots(values, defs)
