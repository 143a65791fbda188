"""Links between documents whose word n-grams overlap: a chosen-path similarity join.

In each run a document picks one of its n-grams by a random order that all documents share. Two
documents with similarity s pick the same one with probability s and fall into one bucket.
Buckets above a size are split again by a second and third pick. Small buckets are compared
directly, large ones in blocks. Runs are repeated until a pair at the threshold is missed with
less than the allowed probability. Documents with equal n-gram sets take part once.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.llm.components import connected_components
from meterlytics.llm.names import unused
from meterlytics.llm.words import SLICE_BYTES, Texts, joined, mixed, room, slices, texts_of, windows, words_of
from meterlytics.session import new_work_dir
from meterlytics.sources.tables import table_path

LEVELS = 3


def ngram_sets(texts: Texts, n: int) -> list[np.ndarray]:
    """Sorted distinct n-grams of each text; a shorter text is a single one, no words are none."""
    words = words_of(texts)
    grams, fits = windows(words.codes, n), room(words.bounds) >= n
    found = []
    for i, j in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        own = np.sort(grams[i:j][fits[i : min(j, len(grams))]] if j - i >= n else windows(words.codes[i:j], j - i)[:1] if j > i else words.codes[:0])
        found.append(own[np.append(True, own[1:] != own[:-1])[: len(own)]])
    return found


def run_count(threshold: float, miss: float) -> int:
    """Runs after which a pair at ``threshold`` that every level may separate is still missed with at most ``miss``."""
    return math.ceil(math.log(miss) / math.log1p(-(threshold**LEVELS)))


def _paths(sets: list[np.ndarray], runs: int) -> np.ndarray:
    """For each set, run and level, a key of the n-grams picked so far."""
    sizes = np.array([len(s) for s in sets])
    full = np.flatnonzero(sizes)
    keys = np.zeros((len(sets), runs, LEVELS), np.uint64)
    if len(full):
        grams, at = np.concatenate(sets), np.append(0, np.cumsum(sizes[full]))[:-1]
        factors = mixed(np.arange(1, runs * LEVELS + 1, dtype=np.uint64)) | np.uint64(1)
        for r in range(runs):
            key = np.full(len(full), r, np.uint64)
            for level in range(LEVELS):
                key = joined(key, np.minimum.reduceat(grams * factors[r * LEVELS + level], at))
                keys[full, r, level] = key
    return keys.reshape(len(sets), -1).view(np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))


def _code(grams: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def _signatures(rows: DataFrame, n: int, runs: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "text"):
            sets = ngram_sets(texts, n)
            code = [_code(s) for s in sets]
            yield pa.RecordBatch.from_arrays([part.column("_id"), pa.array(code, pa.int64()), _lists(_paths(sets, runs))], names=["_id", "code", "paths"])

    return rows.mapInArrow(run, f"_id {rows.schema['_id'].dataType.simpleString()}, code long, paths array<long>")


def _buckets(classes: DataFrame, runs: int, most: int, folder: str) -> DataFrame:
    """Where each class is compared: ``_id``, ``run``, ``key`` and ``size`` of buckets with two classes or more."""
    live = classes.select("_id", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.slice("paths", r * LEVELS + 1, LEVELS))).alias("run", "path"))
    found = []
    for level in range(LEVELS):
        live = live.withColumn("key", F.col("path")[level])
        sizes = live.groupBy(F.col("run").alias("_run"), F.col("key").alias("_key")).agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
        sized = live.join(sizes, (F.col("run") == F.col("_run")) & (F.col("key") == F.col("_key"))).drop("_run", "_key")
        sized.write.parquet(f"{folder}/{level}")
        sized = classes.sparkSession.read.parquet(f"{folder}/{level}")
        found.append((sized if level == LEVELS - 1 else sized.filter(F.col("size") <= most)).select("_id", "run", "key", "size"))
        live = sized.filter(F.col("size") > most).select("_id", "run", "path")
    return found[0].union(found[1]).union(found[2])


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each two sets."""
    grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    column = np.cumsum(np.append(True, grams[1:] != grams[:-1])[: len(grams)]) - 1
    shared = np.bincount(column)[column] > 1 if len(column) else np.zeros(0, bool)
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    total = np.zeros((len(sets), len(sets)), np.float64)
    for start in range(0, int(column.max(initial=-1)) + 1, 4096):
        i, j = np.searchsorted(column, [start, start + 4096])
        block = np.zeros((len(sets), 4096), np.float32)
        block[owner[i:j], column[i:j] - start] = 1
        total += block @ block.T
    return total


def _compare(n: int, threshold: float):
    """Links inside each sorted group of rows; every pair counts in the first run that brings it together."""

    def group(rows: pa.Table, sets: list[np.ndarray]) -> list[tuple[int, int, int]]:
        if pc.count_distinct(rows.column("_id")).as_py() < len(sets):
            # Rows that repeat a doc_id: the first one with the document's n-grams stands for all.
            first: dict = {}
            for i, (name, code) in enumerate(zip(rows.column("_id").to_pylist(), rows.column("code").to_pylist(), strict=True)):
                if name not in first and _code(sets[i]) == code:
                    first[name] = i
            only = list(first.values())
            return [(only[a], only[b], n) for a, b, n in group(rows.take(pa.array(only)), [sets[i] for i in only])]
        size = np.array([len(s) for s in sets])
        both = overlaps(sets)
        linked = both >= threshold * (size[:, None] + size - both) - 1e-9
        np.fill_diagonal(linked, False)
        run = rows.column("run")[0].as_py()
        keys = np.array(rows.column("keys").to_pylist(), dtype=object).reshape(len(sets), -1)
        for r in range(run):
            key = np.array([0 if k is None else k for k in keys[:, r]], dtype=np.int64)
            linked &= (key[:, None] != key) | (key == 0)
        block = np.array(rows.column("block").to_pylist())
        if rows.column("low")[0].as_py() != rows.column("high")[0].as_py():
            linked &= block[:, None] != block
        root = np.arange(len(sets))
        while True:
            near = np.where(linked, root, len(sets)).min(1, initial=len(sets))
            if (near >= root).all():
                break
            root = np.minimum(root, near)
        weight = linked @ np.array(rows.column("copies").to_pylist())
        return [(i, int(root[i]), int(weight[i])) for i in np.flatnonzero(linked.any(1))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["run", "key", "low", "high"]

        def emit(table: pa.Table) -> pa.RecordBatch:
            keys = np.stack([table.column(c).to_numpy() for c in names])
            cuts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0))).tolist()
            sizes = pc.binary_length(table.column("text")).to_numpy()
            out: list[tuple[int, int, int]] = []
            sets: list[np.ndarray] = []
            made = 0
            for i, j in zip(cuts, [*cuts[1:], table.num_rows], strict=True):
                if j > made:  # the sets of this group and of those after it that fit into a slice
                    to = max(j, made + int(np.searchsorted(np.cumsum(sizes[made:]), SLICE_BYTES)))
                    sets, at, made = ngram_sets(texts_of(table.column("text").slice(i, to - i)), n), i, to
                out += [(i + a, i + b, w) for a, b, w in group(table.slice(i, j - i), sets[i - at : j - at])]
            ids = table.column("_id").combine_chunks()
            node, root, links = (np.array(x, dtype=np.int64) for x in zip(*out, strict=True)) if out else (np.zeros(0, np.int64),) * 3
            return pa.RecordBatch.from_arrays([ids.take(pa.array(node)), ids.take(pa.array(root)), pa.array(links)], names=["a", "b", "links"])

        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            if not held.num_rows:
                continue
            keys = np.stack([held.column(c).to_numpy() for c in names])
            start = int(np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0)))[-1])
            if start:  # the last group may go on in the next batch
                yield emit(held.slice(0, start))
                held = held.slice(start)
        if held is not None and held.num_rows:
            yield emit(held)

    return run


def similar_documents(docs: DataFrame, threshold: float = 0.8, n: int = 5, miss: float = 1e-4, most: int = 128) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every document.

    ``n_links`` counts the other documents with a Jaccard similarity of word ``n``-grams of at least
    ``threshold``. Documents linked directly or through others share a ``class_id``, the smallest
    doc_id among them; a document without links is its own class. Texts under ``n`` words
    are one n-gram, and texts without words, NULL ones too, are copies of each other. Rows that
    repeat a doc_id count as one document, and rows without one are left out.

    Comparing a bucket of k different texts takes k * k / 2 comparisons in blocks of ``most``;
    only sums per document leave a block. ``miss`` bounds the chance to overlook a link at the threshold.
    """
    spark, runs = docs.sparkSession, run_count(threshold, miss)
    folder = new_work_dir(spark, "similar")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.col("doc_id").alias("_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).filter("_id is not null")
    _signatures(rows, n, runs).write.parquet(f"{folder}/documents")
    signed = spark.read.parquet(f"{folder}/documents").groupBy("_id").agg(F.min(F.struct("code", "paths")).alias("s")).select("_id", "s.*")
    classes = signed.groupBy("code").agg(F.min("_id").alias("_id"), F.count(F.lit(1)).alias("copies"), F.first("paths").alias("paths"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    buckets = _buckets(classes.filter(F.col("paths")[0] != 0), runs, most, f"{folder}/buckets")
    # The final keys of a class by run tell whether two classes have met before.
    final = F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.try_element_at(F.col("_by"), r))
    keys = buckets.groupBy(F.col("_id").alias("_of")).agg(F.map_from_entries(F.collect_list(F.struct("run", "key"))).alias("_by")).select("_of", final.alias("keys"))
    where = buckets.join(keys, F.col("_id") == F.col("_of")).drop("_of")
    # A bucket whose classes were all together in an earlier run has nothing to add.
    together = [F.when((F.col("run") > r) & (F.count(F.col("keys")[r]) == F.count(F.lit(1))) & (F.min(F.col("keys")[r]) == F.max(F.col("keys")[r])), True) for r in range(runs - 1)]
    new = where.groupBy(F.col("run"), F.col("key")).agg(F.coalesce(*together, F.lit(False)).alias("old")).filter("not old").select(F.col("run").alias("_run"), F.col("key").alias("_key"))
    where = where.join(new, (F.col("run") == F.col("_run")) & (F.col("key") == F.col("_key"))).drop("_run", "_key")
    asked = where.groupBy(F.col("_id").alias("_of")).agg(F.first("keys").alias("keys"), F.collect_list(F.struct("run", "key", "size")).alias("in"))
    asked = asked.join(classes.select(F.col("_id").alias("_class"), "copies", "code"), F.col("_of") == F.col("_class")).drop("_class")

    asked_rows = rows.join(asked, F.col("_id") == F.col("_of")).drop("_of")
    placed = asked_rows.select("_id", "keys", "copies", "code", "text", F.explode("in").alias("at")).select("*", "at.*").drop("at")
    count = F.ceil(F.col("size") / most).cast("int")
    placed = placed.withColumn("block", F.when(F.col("size") <= most, 0).otherwise(F.pmod(F.hash("_id", "run"), count)))
    placed = placed.withColumn("_other", F.explode(F.when(F.col("size") <= most, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), count - 1))))
    placed = placed.withColumn("low", F.least("block", "_other")).withColumn("high", F.greatest("block", "_other")).drop("_other", "size")
    compared = placed.repartition("run", "key", "low", "high").sortWithinPartitions("run", "key", "low", "high").mapInArrow(_compare(n, threshold), f"a {kind}, b {kind}, links long")
    compared.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    roots = connected_components(links)
    weights = links.groupBy(F.col("a").alias("_a")).agg(F.sum("links").alias("links"))
    grouped = classes.join(roots, F.col("_id") == F.col("node"), "left").join(weights, F.col("_id") == F.col("_a"), "left")
    grouped = grouped.select("code", F.coalesce("root", "_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("_id", F.col("code").alias("_code")).join(grouped, F.col("_code") == F.col("code")).select(F.col("_id").alias("doc_id"), "class_id", "n_links")


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its class; rows without doc_id stay."""
    (gone,) = unused(docs, "_id")
    dropped = similar_documents(docs, **options).filter("doc_id <> class_id").select(F.col("doc_id").alias(gone))
    return docs.join(dropped, F.col("doc_id") == F.col(gone), "left_anti")


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of similar documents and its number of links."""
    return similar_documents(spark.read.parquet(table_path(tables_dir, "documents")))
