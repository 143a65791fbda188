"""Packing documents into training sequences with a grouping genetic algorithm.

Documents become pieces of at most one sequence length. Blocks of a few thousand pieces are
packed apart from each other, each by several islands: separate populations of packings. A
child takes whole well-filled sequences from one parent and the rest from the other; pieces
that would then be there twice or nowhere are placed by best fit. Between epochs the islands of
a block exchange their best packings. A block ends as soon as no packing can be shorter.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.llm.names import unused
from meterlytics.llm.tokens import Encoder
from meterlytics.llm.words import slices
from meterlytics.session import new_work_dir
from meterlytics.sources.tables import table_path

END = 2


def token_pieces(docs: DataFrame, capacity: int = 1024, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's token ids and an end id, cut into pieces of at most ``capacity``.

    Returns doc_id, ``piece`` from 0, ``start`` (ids before it), ``length`` and ``tokens`` (32-bit
    little-endian). All pieces but the first are full. NULL and empty texts are a single
    end id. Repeated rows are pieces of their own. ``tokenizer_dir`` defaults to TOKENIZER_DIR
    and must be readable where tasks run.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        for part, texts in slices(batches, "text"):
            found = encode(texts)
            n = np.diff(found.bounds) + 1
            ids = np.insert(found.ids.astype("<u4"), found.bounds[1:], END)
            count = -(-n // capacity)
            row = np.repeat(np.arange(len(n)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            first = (n - 1) % capacity + 1
            start = np.where(piece > 0, first[row] + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, first[row])
            offsets = np.append(0, np.cumsum(length)) * 4
            tokens = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(row)), *map(pa.array, (piece.astype(np.int32), start, length)), tokens], names=["doc_id", "piece", "start", "length", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, tokens binary")


def best_fit(lengths: list[int], items: list[int], bins: list[list[int]], capacity: int) -> None:
    """Put ``items``, longest first, each into the fullest of ``bins`` that has room, else into a new one."""
    rooms: dict[int, list[int]] = {}
    free = 0
    for b, members in enumerate(bins):
        room = capacity - sum([lengths[i] for i in members])
        rooms.setdefault(room, []).append(b)
        free |= 1 << room
    for i in sorted(items, key=lengths.__getitem__, reverse=True):
        size = lengths[i]
        fits = free >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            b = rooms[room].pop()
            if not rooms[room]:
                free ^= 1 << room
            bins[b].append(i)
        else:
            room, b = capacity, len(bins)
            bins.append([i])
        rooms.setdefault(room - size, []).append(b)
        free |= 1 << (room - size)


def _cost(lengths: list[int], bins: list[list[int]]) -> tuple[int, int]:
    """Fewer sequences first, then fuller ones: uneven filling leaves room to save one later."""
    return len(bins), -sum(sum([lengths[i] for i in b]) ** 2 for b in bins)


def cross(lengths: list[int], one: list[list[int]], other: list[list[int]], capacity: int, rng: np.random.Generator) -> list[list[int]]:
    """``one`` with some well-filled sequences of ``other`` put in whole."""
    fills = np.array([sum([lengths[i] for i in b]) for b in other])
    chosen = np.flatnonzero((fills >= np.quantile(fills, 0.5)) & (rng.random(len(fills)) < 0.5))
    new = [list(other[b]) for b in chosen]
    there = {i for b in new for i in b}
    lost: list[int] = []
    for b in one:
        if there.isdisjoint(b):
            new.append(list(b))
        else:
            lost.extend(i for i in b if i not in there)
    # The emptiest sequences are opened too, so that their pieces can fill gaps.
    new.sort(key=lambda b: sum([lengths[i] for i in b]), reverse=True)
    for b in new[len(new) - len(new) // 20 - 1 :]:
        lost.extend(b)
    del new[len(new) - len(new) // 20 - 1 :]
    best_fit(lengths, lost, new, capacity)
    return new


def evolve(lengths: list[int], seeds: list[list[list[int]]], capacity: int, rng: np.random.Generator, size: int = 5, generations: int = 8) -> list[list[int]]:
    """The best packing that a population of ``size`` finds, starting with ``seeds``."""
    least = -(-sum(lengths) // capacity)
    least = max(least, sum(2 * x > capacity for x in lengths))
    people = list(seeds)
    if not people:
        people.append([])
        best_fit(lengths, list(range(len(lengths))), people[0], capacity)
    while len(people) < size and min(map(len, people)) > least:
        # Other starts: a random quarter opens sequences, the rest goes by best fit.
        order = rng.permutation(len(lengths)).tolist()
        bins = [[i] for i in order[: len(order) // 4]]
        best_fit(lengths, order[len(order) // 4 :], bins, capacity)
        people.append(bins)
    ranked = sorted(((_cost(lengths, p), k, p) for k, p in enumerate(people)), key=lambda x: x[:2])
    for step in range(generations):
        if ranked[0][0][0] <= least:
            break
        a, b = rng.choice(len(ranked), 2, replace=False)
        for one, other in ((a, b), (b, a)):
            child = cross(lengths, ranked[one][2], ranked[other][2], capacity, rng)
            ranked.append((_cost(lengths, child), size + 2 * step + (one == a), child))
        ranked = sorted(ranked, key=lambda x: x[:2])[:size]
    return ranked[0][2]


def pack(pieces: DataFrame, capacity: int = 1024, block: int = 4096, islands: int = 3, epochs: int = 2) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and the ``offset`` of each piece in its sequence.

    ``length`` must lie between 1 and ``capacity``. Earlier columns of these two
    names are replaced, and all others stay as they are. The pieces
    are first written to the shared work folder, so that lost executors don't cause them to be made again.
    """
    spark = pieces.sparkSession
    folder = new_work_dir(spark, "pieces")
    row, at, sequence, place = unused(pieces, "_row", "_at", "_sequence", "_place")
    pieces.withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
    stored = spark.read.parquet(folder)
    small = stored.filter(F.col("length") < capacity)
    count = max(1, -(-small.count() // block))
    blocks = (
        small.groupBy(F.pmod(F.xxhash64(row), F.lit(count)).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct(F.col(row).alias("_row"), "length"))).alias("items"))
        .select("block", F.col("items._row").alias("rows"), F.col("items.length").alias("lengths"), F.array().cast("array<array<int>>").alias("elites"))
    )
    schema = "block long, island int, rows array<long>, lengths array<long>, bins array<int>, cost long"

    def epoch(number: int):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for r in frame.itertuples(index=False):
                    lengths = [int(x) for x in r.lengths]
                    seeds = []
                    for elite in r.elites:
                        bins: list[list[int]] = [[] for _ in range(int(max(elite)) + 1)]
                        for i, b in enumerate(elite):
                            bins[b].append(i)
                        seeds.append(bins)
                    best = evolve(lengths, seeds, capacity, np.random.default_rng([number, int(r.block), int(r.island)]))
                    owner = np.zeros(len(lengths), np.int32)
                    for b, members in enumerate(best):
                        owner[members] = b
                    yield pd.DataFrame({"block": [r.block], "island": [r.island], "rows": [r.rows], "lengths": [r.lengths], "bins": [owner], "cost": [len(best)]})

        return run

    for number in range(epochs):
        spread = blocks.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1)))).repartition(min(count * islands, 4096), "block", "island")
        found = spread.mapInPandas(epoch(number), schema)
        blocks = found.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("cost", "island", "bins"))).alias("elites"), F.first("rows").alias("rows"), F.first("lengths").alias("lengths"))
        blocks = blocks.select("block", "rows", "lengths", F.col("elites.bins").alias("elites"))

    def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples(index=False):
                bins, lengths = np.asarray(r.bins, np.int64), np.asarray(r.lengths)
                order = np.argsort(bins, kind="stable")
                before = np.cumsum(lengths[order]) - lengths[order]
                first = np.append(True, bins[order][1:] != bins[order][:-1])
                offset = before - np.repeat(before[first], np.diff(np.append(np.flatnonzero(first), len(order))))
                yield pd.DataFrame({"_at": np.asarray(r.rows)[order], "sequence_id": (int(r.block) << 24) + bins[order], "offset": offset})

    best = blocks.select("block", "rows", "lengths", F.col("elites")[0].alias("bins")).mapInPandas(places, "_at long, sequence_id long, offset long").toDF(at, sequence, place)
    placed = stored.join(best, F.col(row) == F.col(at), "left")
    # A full piece is a sequence of its own.
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    return placed.select(*kept, F.coalesce(sequence, -1 - F.col(row)).alias("sequence_id"), F.coalesce(place, F.lit(0)).alias("offset"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with a checksum of their ids and their place in a sequence."""
    pieces = token_pieces(spark.read.parquet(table_path(tables_dir, "documents")))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")))
