"""Removal of passages of several lines that many documents share.

Texts are cut into chunks of lines where a rolling hash over the lines' hashes says so. The cuts
depend on nearby lines only, so lines added or removed elsewhere don't shift them, and a copied
passage falls into the same chunks again. Chunks that stand earlier are found first. In all other
chunks, each line is then looked up with the next one. That extends a match line by line past the
outer cuts, and finds passages too short to hold a whole chunk. What is removed has been compared
with the bytes of its first copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.llm.names import unused
from meterlytics.llm.words import NOT_SPACE, Texts, fingerprints, mixed, slices
from meterlytics.session import new_work_dir
from meterlytics.sources.tables import table_path

#: A chunk ends at one in this many lines, on average.
CHUNK_LINES = 4
_BASE = np.uint64(0x9E3779B97F4A7C15)


def full_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first byte and end of every line that isn't blank."""
    data, offsets = texts
    cut = np.zeros(len(data) + 1, bool)
    cut[1:] = data == 10
    cut[offsets] = True
    starts = np.flatnonzero(cut[:-1])
    ends = np.append(starts, len(data))[1:]
    if len(starts):
        full = np.logical_or.reduceat(NOT_SPACE[data], starts)
        starts, ends = starts[full], ends[full]
    # The line feed at a line's end doesn't count: the last line of a text may lack it.
    ends = ends - (data[ends - 1] == 10)
    return np.searchsorted(offsets, starts, side="right") - 1, starts, ends


def chunk_borders(own: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which lines end a chunk and start the next: by a rolling hash over two lines, and each text's first and last."""
    border = np.ones(len(codes), bool)
    rolled = codes[:-1] * _BASE + codes[1:]
    border[1:] = mixed(rolled) % np.uint64(CHUNK_LINES) == 0
    other = own[1:] != own[:-1]
    border[1:] |= other
    border[:-1] |= other
    border[-1:] = True
    return border


def _digest(raw: bytes) -> bytes:
    return hashlib.blake2b(raw, digest_size=16).digest()


def _chunks(rows: DataFrame) -> DataFrame:
    """Place and digest of each chunk and, in ``pairs``, of every two neighbouring lines in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "text"):
            own, starts, ends = full_lines(texts)
            raw = memoryview(texts.data)

            def pieces(first: np.ndarray, last: np.ndarray) -> list[pa.Array]:
                a, b = starts[first], ends[last]
                codes = [_digest(raw[i:j]) for i, j in zip(a.tolist(), b.tolist(), strict=True)]
                return [pa.array(a - texts.offsets[own[first]]), pa.array(b - a), pa.array(codes, pa.binary())]

            at = np.flatnonzero(chunk_borders(own, fingerprints(texts.data, starts, ends)))
            inside = own[at[1:]] == own[at[:-1]]
            first, last = at[:-1][inside], at[1:][inside]
            pair = np.flatnonzero(own[1:] == own[:-1])
            bounds = np.append(np.searchsorted(pair, first), len(pair)).astype(np.int32)
            pairs = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(pieces(pair, pair + 1), names=["at", "size", "code"]))
            yield pa.RecordBatch.from_arrays([part.column("_id").take(pa.array(own[first])), *pieces(first, last), pairs], names=["_id", "at", "size", "code", "pairs"])

    return rows.mapInArrow(run, f"_id {rows.schema['_id'].dataType.simpleString()}, at long, size long, code binary, pairs array<struct<at: long, size: long, code: binary>>")


def _with_first(pieces: DataFrame, folder: str) -> DataFrame:
    """``pieces`` with the place of the first equal one, NULL for that one itself.

    First places are written, so that Spark can broadcast few of them and split the join where many pieces are equal.
    """
    firsts = pieces.groupBy("code").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("_id", "at")).alias("first")).filter("n > 1")
    firsts.select(F.col("code").alias("_code"), "first").write.parquet(folder)
    found = pieces.join(pieces.sparkSession.read.parquet(folder), F.col("code") == F.col("_code"), "left").drop("_code")
    return found.withColumn("first", F.when(F.struct("_id", "at") != F.col("first"), F.col("first")))


def _first_bytes(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """The bytes of the first copy of each repeated piece, by digest."""
    places = repeated.groupBy(F.col("first._id").alias("_of")).agg(F.collect_set(F.struct(F.col("first.at").alias("at"), "size", "code")).alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, places in zip(batch.column("text"), batch.column("places"), strict=True):
                raw = text.as_py().encode()
                found = [(p["code"], raw[p["at"] : p["at"] + p["size"]]) for p in places.as_py()]
                # Another text with the same doc_id may have other lines here.
                found = [(code, piece) for code, piece in found if _digest(piece) == code]
                yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.binary()) for k in (0, 1)], names=["_code", "raw"])

    return rows.join(places, F.col("_id") == F.col("_of")).select("text", "places").mapInArrow(run, "_code binary, raw binary").groupBy("_code").agg(F.any_value("raw").alias("raw"))


def _repeated_pieces(rows: DataFrame) -> DataFrame:
    """Place and bytes of each chunk or pair of lines that stands earlier."""
    spark, folder = rows.sparkSession, new_work_dir(rows.sparkSession, "lines")
    _chunks(rows).write.parquet(f"{folder}/chunks")
    chunks = _with_first(spark.read.parquet(f"{folder}/chunks"), f"{folder}/first_chunks")
    # A repeated chunk goes whole, and all its pairs stand in its first copy.
    chunks.withColumn("pairs", F.when(F.col("first").isNull(), F.col("pairs"))).write.parquet(f"{folder}/compared")
    chunks = spark.read.parquet(f"{folder}/compared")
    pairs = _with_first(chunks.select("_id", F.inline("pairs")), f"{folder}/first_pairs")
    chunks.drop("pairs").unionByName(pairs).filter("first is not null").write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")
    _first_bytes(rows, repeated).write.parquet(f"{folder}/bytes")
    return repeated.join(spark.read.parquet(f"{folder}/bytes"), F.col("code") == F.col("_code")).select("_id", "at", "raw")


def remove_repeated_chunks(docs: DataFrame, least_words: int = 10) -> DataFrame:
    """``docs`` without passages of several lines that stand earlier.

    A passage is a run of lines, each of which stands earlier together with the next one. Passages with fewer
    than ``least_words`` words stay, such as the closing braces of source code.

    Earlier is in a smaller doc_id, or before in the same text; so the first copy of every line stays.
    Blank lines don't count as neighbours. They go with the lines around them, and where nothing
    else would be left. Lines and what is between them must have equal bytes. All rows stay, a full
    copy of several lines with an empty text; ``removed_bytes`` and ``removed_chunks`` (chunks, and pairs
    of lines outside them, that stand earlier) are added. NULL texts stay NULL. Rows without doc_id are left as they are,
    and rows that repeat a doc_id count as one document. Earlier columns named like the two added
    ones are replaced; all others stay as they are.
    """
    rows = docs.select(F.col("doc_id").alias("_id"), F.col("text").cast("string").alias("text"))
    of, places = unused(docs, "_of", "_marks")
    later = _repeated_pieces(rows.filter("_id is not null and text is not null"))
    marks = later.groupBy(F.col("_id").alias(of)).agg(F.collect_set(F.struct("at", "raw")).alias(places))
    found = docs.withColumn("text", F.col("text").cast("string")).join(marks, F.col("doc_id") == F.col(of), "left").drop(of)
    schema = docs.withColumn("text", F.col("text").cast("string")).withColumns({"removed_bytes": F.lit(0).cast("long"), "removed_chunks": F.lit(0).cast("long")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, marks = batch.column("text"), batch.column(places)
            new, size, count = texts.to_pylist(), np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for i in np.flatnonzero(marks.is_valid().to_numpy(zero_copy_only=False)):
                raw, parts, done, runs = (new[i] or "").encode(), [], 0, []
                for m in sorted(marks[int(i)].as_py(), key=lambda m: m["at"]):
                    at, stop = m["at"], m["at"] + len(m["raw"])
                    # Another text with the same doc_id may have other lines here.
                    if raw[at:stop] != m["raw"]:
                        continue
                    if runs and at < runs[-1][1]:  # shares a line with the piece before it
                        runs[-1][1:] = max(stop, runs[-1][1]), runs[-1][2] + 1
                    else:
                        runs.append([at, stop, 1])
                for at, stop, pieces in runs:
                    if len(raw[at:stop].split()) >= least_words:
                        parts.append(raw[done:at])
                        count[i] += pieces
                        done = stop + (raw[stop : stop + 1] == b"\n")
                if count[i]:
                    left = b"".join([*parts, raw[done:]])
                    left = left if left.strip(b" \t\n\v\f\r") else b""
                    size[i] = len(raw) - len(left)
                    new[i] = left.decode()
            columns = {**{n: batch.column(n) for n in batch.schema.names}, "text": pa.array(new, pa.string()), "removed_bytes": pa.array(size), "removed_chunks": pa.array(count)}
            yield pa.RecordBatch.from_pydict({f.name: columns[f.name] for f in schema})

    return found.mapInArrow(run, schema)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document or part has."""
    return remove_repeated_chunks(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"))
