"""Captured HTTP readings documents (XML): validation, parsing, decoding to measures.

A document's root (any name) holds ``sn``, ``paracnt``, ``datet`` (device time, day first)
and ``param0`` to ``param166``, the text of each measure by catalog number.  Documents are
parsed with ``from_xml`` against a fixed schema; malformed ones land in a corrupt-record
column instead of failing the task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARAMS = 167
DEVICE_TIME_FORMAT = "d/M/yyyy H:m:s"
_CORRUPT = "_corrupt_record"

# A decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("sn", T.StringType()), T.StructField("paracnt", T.StringType()), T.StructField("datet", T.StringType())]
    + [T.StructField(f"param{i}", T.ArrayType(T.StringType())) for i in range(PARAMS)]
    + [T.StructField(_CORRUPT, T.StringType())]
)

# Read empty elements as empty text, not NULL: NULL then means the element is absent.
_XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "nullValue": "\u0000"}


# Parts that may hold tags as text. A CDATA section leaves a bracket, as it is text and not allowed outside the root.
NOT_MARKUP = r"(?s)^\uFEFF|<!--.*?-->|<!(\[)CDATA\[.*?\]\]>|<\?.*?\?>|<!DOCTYPE[^>\[]*+(?:\[.*?\]\s*)?>"
TAG = r"""<(?:[^<>"']++|"[^"]*+"|'[^']*+')*+>"""


def single_root(text: Column) -> Column:
    """Whether ``text`` is one element, with nothing but white space, comments and instructions around it.

    Tags are counted by depth. Whether their names match is left to the parser, which stops at the
    root's end and so misses what follows it.
    """
    rest = F.regexp_replace(text, NOT_MARKUP, "$1")
    step = lambda tag: F.when(tag.startswith("</"), -1).when(tag.endswith("/>"), 0).otherwise(1)
    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("roots"))
    count = lambda acc, tag: F.struct((acc["depth"] + step(tag)).alias("depth"), (acc["roots"] + F.when(acc["depth"] == 0, 1).otherwise(0)).alias("roots"))
    end = F.aggregate(F.regexp_extract_all(rest, F.lit(TAG), 0), start, count)
    return rest.rlike(r"(?s)^\s*+<.*>\s*$") & (end["depth"] == 0) & (end["roots"] == 1)


def number(text: Column) -> Column:
    """Trimmed text as a double when it is a decimal number, else NULL (so ``nan`` is NULL)."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def device_time(text: Column) -> Column:
    return F.try_to_timestamp(F.trim(text), F.lit(DEVICE_TIME_FORMAT))


def parsed(payloads: DataFrame) -> DataFrame:
    """Payload rows with their parsed document in ``doc``, NULL if it isn't a single element.

    The document goes through a generator, so filters on it read a column and don't parse it again.
    """
    doc = F.when(single_root(F.col("payload")), F.from_xml(F.col("payload"), SNAPSHOT_SCHEMA, _XML_OPTIONS))
    return payloads.select("*", F.explode(F.array(doc)).alias("doc"))


def reject_reason(doc: Column | None = None) -> Column:
    """First reason a document must be rejected, NULL when valid."""
    doc = F.col("doc") if doc is None else doc
    return (
        F.when(doc.getField(_CORRUPT).isNotNull() | doc.isNull(), F.lit("malformed"))
        .when(
            doc.getField("sn").isNull() | doc.getField("paracnt").isNull() | doc.getField("datet").isNull(),
            F.lit("missing_field"),
        )
        .when(F.trim(doc.getField("paracnt")) != F.lit(str(PARAMS)), F.lit("paracnt"))
        .when(device_time(doc.getField("datet")).isNull(), F.lit("datet"))
    )


def validate_xml_snapshots(payloads: DataFrame) -> DataFrame:
    return parsed(payloads).select("meter_id", "ts", reject_reason().alias("reject_reason"))


def valid_documents(payloads: DataFrame) -> DataFrame:
    return parsed(payloads).filter(reject_reason().isNull())


def parse_xml_snapshots(payloads: DataFrame) -> DataFrame:
    """One row per valid document and ``param`` element present: serial, device time, text."""
    docs = valid_documents(payloads)
    params = F.array(
        *[F.struct(F.lit(i).cast("long").alias("api_no"), F.col("doc").getField(f"param{i}").alias("texts")) for i in range(PARAMS)]
    )
    each = F.transform(F.filter(params, lambda p: p["texts"].isNotNull()), lambda p: F.transform(p["texts"], lambda t: F.struct(p["api_no"].alias("api_no"), t.alias("value_text"))))
    return docs.select(
        "meter_id",
        "ts",
        F.trim(F.col("doc.sn")).alias("serial"),
        device_time(F.col("doc.datet")).alias("device_ts"),
        F.inline(F.flatten(each)),
    ).withColumn("value_text", F.trim("value_text"))


def snapshot_measures(payloads: DataFrame, defs: DataFrame) -> DataFrame:
    """Measures of valid documents keyed by serial and device time, one row per
    ``(meter_id, ts, api_no)``; repeated documents count once and disagreeing ones keep the
    largest value."""
    rows = parse_xml_snapshots(payloads).select(
        F.col("serial").alias("meter_id"), F.col("device_ts").alias("ts"), "api_no", number(F.col("value_text")).alias("value")
    )
    merged = rows.groupBy("meter_id", "ts", "api_no").agg(F.max("value").alias("value"))
    # The catalog has 167 rows: broadcast.
    return merged.join(F.broadcast(defs.select("api_no", "csv_code")), "api_no", "left").select(
        "meter_id", "ts", "api_no", "csv_code", "value"
    )
