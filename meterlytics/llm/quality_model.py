"""Document quality from a factorisation machine.

The features of a text are its hashed words, bins of structure statistics and bins of chosen
metadata. Every feature has a weight and a short vector; each pair of features adds the product
of their vectors. The sum over all pairs is half of (the squared sum minus the sum of squares)
per vector component, so a score takes time linear in the number of features.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.llm.words import Texts, per_text, slices, text_index, words_of
from meterlytics.sources.tables import table_path

WORD_SLOTS = 1 << 14
BINS = 24
STATISTICS = ("words", "word_length", "upper", "digits", "symbols", "marks", "wide", "distinct", "line_words")

#: Upper case, digits, symbols, sentence marks, bytes outside ASCII.
_KINDS = np.zeros((5, 256), dtype=bool)
for _row, _bytes in zip(_KINDS, (range(0x41, 0x5B), range(0x30, 0x3A), b"#*$%&|<>{}[]^~_=+\\@/", b"!?;:", range(0x80, 0x100)), strict=True):
    _row[list(_bytes)] = True


class Features(NamedTuple):
    """Text i has the features ``slots[bounds[i]:bounds[i + 1]]`` with these ``values``."""

    slots: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


class Machine(NamedTuple):
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, x: Features) -> np.ndarray:
        """Probability of the label 1 per text."""
        at = x.bounds[:-1]
        parts = self.vectors[x.slots] * x.values[:, None]
        pairs = 0.5 * (np.add.reduceat(parts, at) ** 2 - np.add.reduceat(parts * parts, at)).sum(1)
        return 1 / (1 + np.exp(-np.clip(self.bias + np.add.reduceat(self.weights[x.slots] * x.values, at) + pairs, -30, 30)))


def _share_bin(share: np.ndarray) -> np.ndarray:
    """Bins of a share from 0 to 1, finer near 0."""
    return np.minimum(np.sqrt(np.clip(share, 0, 1)) * (BINS - 1) + 0.999, BINS - 1).astype(np.int64) * (share > 0)


def _size_bin(size: np.ndarray) -> np.ndarray:
    return np.clip(np.log2(1 + np.maximum(size, 0)) * 1.5, 0, BINS - 1).astype(np.int64)


def features_of(texts: Texts, metadata: list[np.ndarray]) -> Features:
    """Hashed words weighted by their share of the text, and one feature per statistic.

    ``metadata`` holds one array of bins (0 to BINS - 1) per column.
    """
    words, (data, offsets) = words_of(texts), texts
    n, own = len(offsets) - 1, text_index(words.bounds)
    count = np.diff(words.bounds)
    key = np.sort((own.astype(np.uint64) << np.uint64(14)) | (words.codes & np.uint64(WORD_SLOTS - 1)))
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    times = np.diff(np.append(first, len(key)))
    key = key[first]
    doc, slot = (key >> np.uint64(14)).astype(np.int64), (key & np.uint64(WORD_SLOTS - 1)).astype(np.int64)

    size = np.maximum(np.diff(offsets), 1)
    lines = per_text(data == 10, offsets) + 1
    distinct = np.bincount(doc, minlength=n) / np.maximum(count, 1)
    bins = [_size_bin(count), np.clip(size / np.maximum(count, 1), 0, BINS - 1).astype(np.int64), *(_share_bin(per_text(kind[data], offsets) / size) for kind in _KINDS), _share_bin(distinct), _size_bin(count / lines), *metadata]
    whole = np.stack([WORD_SLOTS + j * BINS + b for j, b in enumerate(bins)], axis=1)

    docs = np.concatenate([doc, np.repeat(np.arange(n), len(bins))])
    order = np.argsort(docs, kind="stable")
    values = np.concatenate([np.sqrt(times / np.maximum(count, 1)[doc]), np.ones(whole.size)]).astype(np.float32)
    return Features(np.concatenate([slot, whole.ravel()])[order], values[order], np.searchsorted(docs[order], np.arange(n + 1)))


def fit(x: Features, labels: np.ndarray, slots: int, factors: int = 8, epochs: int = 12, batch: int = 256, rate: float = 0.02, seed: int = 7) -> Machine:
    """Logistic loss, minimised with Adam over shuffled batches."""
    rng = np.random.default_rng(seed)
    table = np.concatenate([np.zeros((slots, 1)), rng.normal(0, 0.02, (slots, factors))], axis=1).astype(np.float32)
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    bias, step = float(np.log(share / (1 - share))), 0
    mean, square = np.zeros_like(table), np.zeros_like(table)
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for rows in np.array_split(order, -(-len(order) // batch)) if len(order) else []:
            size = x.bounds[rows + 1] - x.bounds[rows]
            doc = np.repeat(np.arange(len(rows)), size)
            ends = np.cumsum(size)
            take = np.arange(ends[-1]) - np.repeat(ends - size, size) + np.repeat(x.bounds[rows], size)
            slot, value = x.slots[take], x.values[take]
            part = Features(slot, value, np.append(0, ends))
            miss = (Machine(bias, table[:, 0], table[:, 1:]).scores(part) - labels[rows]) / len(rows)
            vectors = table[slot, 1:] * value[:, None]
            sums = np.add.reduceat(vectors, part.bounds[:-1])
            pull = (miss[doc] * value).astype(np.float32)
            slope = np.stack([np.bincount(slot, g, slots) for g in (pull, *(pull * (sums[doc, f] - vectors[:, f]) for f in range(factors)))], axis=1) + 1e-5 * table
            step += 1
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            table -= (rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
            bias -= rate * float(miss.sum())
    return Machine(bias, table[:, 0].copy(), table[:, 1:].copy())


def _bins(part: pa.RecordBatch, metadata: list[str]) -> list[np.ndarray]:
    """Numbers by magnitude, other values by a hash of their text, NULL as 0."""
    found = []
    for name in metadata:
        column = part.column(name)
        if pa.types.is_integer(column.type) or pa.types.is_floating(column.type):
            found.append(_size_bin(np.nan_to_num(column.to_pandas().to_numpy(dtype=float, na_value=0))))
        else:
            found.append(np.array([0 if v is None else 1 + zlib.crc32(str(v).encode()) % (BINS - 1) for v in column.to_pylist()], dtype=np.int64))
    return found


def _inputs(docs: DataFrame, metadata: list[str], *more: Column) -> DataFrame:
    return docs.select(F.col("text").cast("string").alias("text"), *(F.col(c).alias(f"_m{i}") for i, c in enumerate(metadata)), *more)


def train(docs: DataFrame, labels: DataFrame, metadata: list[str], max_rows: int = 12_000) -> Machine:
    """Fit on the labelled documents: ``labels`` has (doc_id, label 0/1) and NULLs are left out.

    At most ``max_rows`` labelled documents are used, those with the smallest hash of their
    doc_id, so that one task can hold their features. Without labels the score is 0.5.
    """
    chosen = labels.filter("doc_id is not null and label is not null").select(F.col("doc_id").alias("_id"), F.col("label").cast("int").alias("_label"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_rows)
    rows = _inputs(docs, metadata, F.col("doc_id").alias("_doc")).join(F.broadcast(chosen), F.col("_doc") == F.col("_id")).drop("_doc", "_id")
    names = [f"_m{i}" for i in range(len(metadata))]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "text"):
            x = features_of(texts, _bins(part, names))
            sizes = [(x.bounds[i], x.bounds[i + 1]) for i in range(part.num_rows)]
            columns = [[a[i:j].astype(t).tobytes() for i, j in sizes] for a, t in ((x.slots, np.int32), (x.values, np.float32))]
            yield pa.RecordBatch.from_arrays([part.column("_label"), *(pa.array(c, pa.binary()) for c in columns)], names=["label", "slots", "values"])

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The order in which rows arrive is not fixed; sorted, they give the same weights each time.
        got = pd.concat([pd.DataFrame({"label": [], "slots": [], "values": []}), *frames]).sort_values(["slots", "values", "label"])
        slots = [np.frombuffer(b, np.int32) for b in got["slots"]]
        x = Features(np.concatenate([np.zeros(0, np.int32), *slots]), np.concatenate([np.zeros(0, np.float32), *(np.frombuffer(b, np.float32) for b in got["values"])]), np.cumsum([0, *map(len, slots)]))
        m = fit(x, got["label"].to_numpy(dtype=float), WORD_SLOTS + BINS * (len(STATISTICS) + len(metadata)))
        yield pd.DataFrame({"bias": [m.bias], "weights": [m.weights.tobytes()], "vectors": [m.vectors.tobytes()]})

    encoded = rows.mapInArrow(encode, "label int, slots binary, values binary")
    m = encoded.repartition(1).mapInPandas(learn, "bias double, weights binary, vectors binary").first()
    weights = np.frombuffer(m["weights"], np.float32)
    return Machine(m["bias"], weights, np.frombuffer(m["vectors"], np.float32).reshape(len(weights), -1))


def score(docs: DataFrame, machine: Machine, metadata: list[str]) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, for every row of ``docs``.

    NULL and empty texts are scored from their statistics. Repeated rows get equal scores.
    """
    names = [f"_m{i}" for i in range(len(metadata))]
    shared = docs.sparkSession.sparkContext.broadcast(tuple(machine))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "text"):
            result = Machine(*shared.value).scores(features_of(texts, _bins(part, names)))
            yield pa.RecordBatch.from_arrays([part.column("_id"), pa.array(result.astype(float))], names=["doc_id", "score"])

    return _inputs(docs, metadata, F.col("doc_id").alias("_id")).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, machine: Machine, metadata: list[str], least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose score is ``least`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(machine))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "text"):
            yield part.filter(pa.array(Machine(*shared.value).scores(features_of(texts, _bins(part, metadata))) >= least))

    return docs.mapInArrow(run, docs.schema)


def quality_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality labels to learn from: two thirds of the documents, by a checksum of the id."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return labels.filter(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and predicted label of every document; no score uses its language or source."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    machine = train(docs, quality_labels(spark, tables_dir), ["n_chars"])
    scored = score(docs, machine, ["n_chars"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
