"""Packing documents into training sequences by column generation for the cutting-stock problem.

A pattern says how many documents of each length fill one sequence. A linear program over the
histogram of lengths finds how often to use each pattern, and a knapsack under the program's prices
finds the patterns worth adding. Patterns are used a whole number of times and take the documents
of each length by rank. The few documents that rounding leaves are combined one sequence at a
time. Only what then fits nowhere is cut.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.llm.names import unused
from meterlytics.llm.word_tokens import WordEncoder
from meterlytics.llm.words import slices
from meterlytics.session import new_work_dir
from meterlytics.sources.tables import table_path

END = 1
PLACES = "array<struct<start: long, length: long, sequence_id: long, offset: long>>"


def token_ids(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with ``tokens``, each text's ids and an end id (32-bit little-endian), in place of ``text``.

    NULL and empty texts are a single end id. An earlier column ``tokens`` is replaced.
    ``tokenizer_dir`` defaults to TOKENIZER_DIR and must be readable where tasks run.
    """
    rows = docs.drop("tokens").withColumn("text", F.col("text").cast("string"))
    schema = rows.drop("text").withColumn("tokens", F.lit(b"")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        for part, texts in slices(batches, "text"):
            found = encode(texts)
            ids = np.insert(found.ids.astype("<u4"), found.bounds[1:], END)
            ends = (found.bounds + np.arange(len(found.bounds))) * 4
            tokens = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([tokens if f.name == "tokens" else part.column(f.name) for f in schema], names=schema.names)

    return rows.mapInArrow(run, schema)


def padded(fill: np.ndarray, capacity: int) -> np.ndarray:
    """How long a sequence with ``fill`` ids gets: ``capacity``, but powers of two aren't padded."""
    return np.where(fill & (fill - 1) == 0, fill, capacity)


class Knapsack:
    """Most valuable items, each as often as needed, that fill exactly 0, 1, ... ``capacity``."""

    def __init__(self, sizes: np.ndarray, values: np.ndarray, capacity: int):
        self.sizes = sizes
        self.best, self.last = np.full(capacity + 1, -np.inf), np.full(capacity + 1, -1)
        self.best[0] = 0
        for i, (size, value) in enumerate(zip(sizes.tolist(), values.tolist(), strict=True)):
            if value > 0:
                copies = capacity // size + 1
                grid = np.full(copies * size, -np.inf)
                grid[: capacity + 1] = self.best[: copies * size]
                paid = value * np.arange(copies)[:, None]
                found = (np.maximum.accumulate(grid.reshape(copies, size) - paid) + paid).ravel()[: capacity + 1]
                better = np.flatnonzero(found > self.best[: len(found)] + 1e-9)
                self.best[better], self.last[better] = found[better], i

    def pattern(self, fill: int) -> np.ndarray:
        """How many of each item the best filling of ``fill`` has."""
        counts = np.zeros(len(self.sizes))
        while fill:
            counts[self.last[fill]] += 1
            fill -= self.sizes[self.last[fill]]
        return counts


def likely_patterns(sizes: np.ndarray, counts: np.ndarray, capacity: int, draws: int, rng: np.random.Generator) -> np.ndarray:
    """Patterns of two to six documents that fill ``capacity``, drawn as often as their lengths occur."""
    at, found = np.full(capacity + 1, -1), [np.zeros((0, len(sizes)), np.int64)]
    at[sizes] = np.arange(len(sizes))
    for n in range(1, 6):
        drawn = rng.choice(len(sizes), (draws, n), p=counts / counts.sum())
        last = at[np.maximum(capacity - sizes[drawn].sum(1), 0)]
        found.append(np.array([np.bincount(x, minlength=len(sizes)) for x in np.column_stack([drawn, last])[last >= 0]], np.int64).reshape(-1, len(sizes)))
    return np.unique(np.concatenate(found), axis=0).T.astype(float)


def linear_program(sizes: np.ndarray, counts: np.ndarray, capacity: int, rounds: int = 10, draws: int = 5000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how often to use each, so that all documents are packed and padding is least.

    A sequence costs its padded length, and one more so that fewer sequences are better. The
    program starts with likely patterns. Then each round prices new ones, until none helps, padding
    is below one in 2000, or ``rounds`` are over.
    """
    m = len(sizes)
    fits = capacity // sizes
    columns, inverse, amount = np.diag(fits).astype(float), np.diag(1 / fits), counts / fits
    cost = padded(fits * sizes, capacity) + 1.0
    ends = 2 ** np.arange(capacity.bit_length())
    least = sizes @ counts * (1 + 1 / capacity)
    new = likely_patterns(sizes, counts, capacity, draws, np.random.default_rng(m))
    for _ in range(rounds):
        new_cost = padded((sizes @ new).astype(int), capacity) + 1.0
        while new.shape[1]:
            gain = (cost @ inverse) @ new - new_cost
            enter = int(np.argmax(gain))
            if gain[enter] <= 1e-6:
                break
            change = inverse @ new[:, enter]
            ratio = np.full(m, np.inf)
            np.divide(amount, change, out=ratio, where=change > 1e-9)
            leave = int(np.argmin(ratio))
            amount = np.maximum(amount - ratio[leave] * change, 0)
            amount[leave] = ratio[leave]
            row = inverse[leave] / change[leave]
            inverse -= np.outer(change, row)
            inverse[leave] = row
            columns[:, leave], cost[leave] = new[:, enter], new_cost[enter]
        if cost @ amount <= least * 1.0005:
            break
        price = cost @ inverse
        sack = Knapsack(sizes, price, capacity)
        # The best filling with one document given, for each length, and the best one of each size that needs no padding.
        given = np.flatnonzero(price + sack.best[capacity - sizes] > capacity + 1 + 1e-6)
        free = ends[sack.best[ends] > ends + 1 + 1e-6]
        if not len(given) + len(free):
            break
        new = np.stack([sack.pattern(capacity - sizes[i]) + (np.arange(m) == i) for i in given] + [sack.pattern(end) for end in free], 1)
    return columns, amount


def exact_filling(free: np.ndarray, room: int) -> dict[int, int] | None:
    """Some of the ``free[length]`` documents that fill ``room`` exactly, or None if none do."""
    if not room:
        return {}
    mask, reach = (1 << (room + 1)) - 1, 1
    steps: list[tuple[int, int, int]] = []
    for size in np.flatnonzero(free[: room + 1])[::-1].tolist():
        left, copies = min(int(free[size]), room // size), 1
        while left:
            # Powers of two of a length reach every number of copies in few steps.
            copies = min(copies, left)
            steps.append((size, copies, reach))
            reach |= (reach << (size * copies)) & mask
            left, copies = left - copies, copies * 2
            if reach >> room & 1:
                found: dict[int, int] = {}
                for size, copies, before in reversed(steps):
                    if not before >> room & 1:
                        found[size] = found.get(size, 0) + copies
                        room -= size * copies
                return found
    return None


class Placer:
    """Hands out the documents of each length by rank and notes where every piece goes."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.order = np.argsort(lengths, kind="stable")
        self.free = np.bincount(lengths, minlength=capacity + 1)
        self.next = np.cumsum(self.free) - self.free
        self.sequences = 0
        self.pieces: list[tuple[np.ndarray, ...]] = []

    def take(self, size: int, count: int) -> np.ndarray:
        rows = self.order[self.next[size] : self.next[size] + count]
        self.next[size] += count
        self.free[size] -= count
        return rows

    def put(self, pattern: dict[int, int], times: int) -> None:
        """``times`` sequences with ``pattern[length]`` documents of each length."""
        offset = 0
        for size, copies in pattern.items():
            rows = self.take(size, copies * times)
            sequence = self.sequences + np.repeat(np.arange(times), copies)
            self.pieces.append((rows, np.zeros_like(rows), np.full_like(rows, size), sequence, offset + np.tile(np.arange(copies) * size, times)))
            offset += size * copies
        self.sequences += times

    def lay(self, rows: np.ndarray, lengths: np.ndarray, capacity: int) -> None:
        """Documents end to end, cut where a sequence is full; the last ids fill sequences of powers of two."""
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        rest = total % capacity
        sizes = [capacity] * (total // capacity) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
        edges = np.append(0, np.cumsum(sizes)).astype(int)
        cuts = np.union1d(edges, ends)
        at, length = cuts[:-1], np.diff(cuts)
        row, sequence = np.searchsorted(ends, at, side="right"), np.searchsorted(edges, at, side="right") - 1
        self.pieces.append((rows[row], at - (ends - lengths)[row], length, self.sequences + sequence, at - edges[sequence]))
        self.sequences += len(sizes)


def place(lengths: np.ndarray, capacity: int, rows: int = 128) -> tuple[np.ndarray, ...]:
    """For each piece: number of its document, start, length, sequence and offset.

    Documents must not be longer than ``capacity``. A linear program covers about ``rows`` lengths
    drawn at random, the most frequent ones always among them. What it leaves is combined exactly.
    """
    work, rng = Placer(lengths, capacity), np.random.default_rng(capacity)
    there = np.flatnonzero(work.free)
    common = there[np.argsort(-work.free[there], kind="stable")[: rows // 16]]
    others = rng.permutation(np.setdiff1d(there, common))
    for part in np.array_split(others, max(1, -(-len(others) // rows))):
        sizes = np.sort(np.concatenate([common, part]))
        # A part of the short documents is held back. They fill what is left of other sequences at the end.
        counts = work.free[sizes] - np.where(sizes <= capacity // 4, work.free[sizes] // 5, 0)
        sizes, counts = sizes[counts > 0], counts[counts > 0]
        if len(sizes):
            columns, amount = linear_program(sizes, counts, capacity)
            fills = (sizes @ columns).astype(int)
            for j in np.flatnonzero((padded(fills, capacity) == fills) & (amount >= 1 - 1e-6)):
                used = columns[:, j] > 0
                work.put(dict(zip(sizes[used].tolist(), columns[used, j].astype(int).tolist(), strict=True)), int(amount[j] + 1e-6))
    left_rows, left = [], []
    for size in range(capacity, 0, -1):
        while work.free[size]:
            work.free[size] -= 1
            pattern = exact_filling(work.free, capacity - size)
            work.free[size] += 1
            if pattern is None:  # nor will it later, with fewer documents
                left.append(np.full(work.free[size], size))
                left_rows.append(work.take(size, work.free[size]))
            else:
                pattern[size] = pattern.get(size, 0) + 1
                work.put(pattern, min(int(work.free[s]) // c for s, c in pattern.items()))
    if left:
        work.lay(np.concatenate(left_rows), np.concatenate(left), capacity)
    return tuple(np.concatenate(part) for part in zip(*work.pieces, strict=True)) if work.pieces else (np.zeros(0, np.int64),) * 5


def pack_tokens(docs: DataFrame, capacity: int = 2048, block: int = 200_000) -> DataFrame:
    """The ids of ``docs.tokens`` in pieces, each with its place in a sequence of ``capacity``, a power of two.

    Returns the other columns of ``docs`` with ``start`` (ids of the document before the piece), ``length``,
    ``tokens`` (the piece's own), ``doc_tokens``, ``sequence_id`` and ``offset``; earlier columns of
    these names are replaced. Longer documents fill whole sequences, and their rest is packed like
    a document. Others stay whole but for a few in each block of about ``block`` documents.
    Every sequence is full or a power of two long. Rows with NULL or empty tokens give no piece.
    Repeated rows are documents of their own.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "tokens")
    row, at, places = unused(docs, "_row", "_at", "_places")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
    stored = spark.read.parquet(folder)
    size = (F.octet_length("tokens") / 4).cast("long")
    sizes = stored.select(F.col(row).alias("row"), size.alias("size")).filter("size > 0")
    count = max(1, -(-sizes.count() // block))
    blocks = sizes.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(count)))

    def run(table: pa.Table) -> pa.Table:
        # By row number, so that a repeated task finds the same places.
        table = table.sort_by("row")
        rows, size, block = table.column("row").to_numpy(), table.column("size").to_numpy(), table.column("block")[0].as_py()
        rest = np.flatnonzero(size % capacity)
        of, start, length, sequence, offset = place(size[rest] % capacity, capacity)
        of = rest[of]
        start = start + size[of] // capacity * capacity
        full = size // capacity
        whole = np.repeat(np.arange(len(size)), full)
        number = np.arange(len(whole))
        first = number.max(initial=-1) + 1
        of = np.concatenate([whole, of])
        parts = [
            np.concatenate([(number - np.repeat(np.cumsum(full) - full, full)) * capacity, start]),
            np.concatenate([np.full_like(whole, capacity), length]),
            np.concatenate([number, first + sequence]) + (block << 32),
            np.concatenate([np.zeros_like(whole), offset]),
        ]
        order = np.lexsort([parts[0], of])
        found = pa.StructArray.from_arrays([pa.array(p[order]) for p in parts], names=["start", "length", "sequence_id", "offset"])
        ends = np.append(0, np.cumsum(np.bincount(of, minlength=len(size))))
        return pa.table({at: pa.array(rows), places: pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), found)})

    found = blocks.groupBy("block").applyInArrow(run, f"{at} long, {places} {PLACES}")
    own = {"start", "length", "tokens", "doc_tokens", "sequence_id", "offset"}
    piece = F.transform(places, lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length"), F.substring("tokens", (p["start"] * 4 + 1).cast("int"), (p["length"] * 4).cast("int")).alias("tokens"), size.alias("doc_tokens"), p["sequence_id"].alias("sequence_id"), p["offset"].alias("offset")))
    return stored.join(found, F.col(row) == F.col(at)).select(*[c for c in docs.columns if c.lower() not in own], F.inline(piece))


def column_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with a checksum of their ids and their place in a sequence."""
    docs = token_ids(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"))
    return pack_tokens(docs).withColumn("ids_crc32", F.crc32("tokens")).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
