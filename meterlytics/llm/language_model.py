"""Log probability of whole documents under a recurrent language model learned from the corpus.

Word counts come from all training documents. The most frequent words have numbers of their
own in the network; all others fall into classes by spelling, inside which a word's share is its
count. The network is trained in parallel by several tasks whose weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.llm.recurrent import Network, Vocabulary, new_network, score, train
from meterlytics.llm.words import LOWER, Texts, mixed, slices, words_of
from meterlytics.session import new_work_dir
from meterlytics.sources.tables import table_path

#: Stands for the end of a document among word fingerprints.
END = np.uint64(0x656E64)
SPELLINGS = 64
#: Weights that are averaged together.
PART = 1 << 13
#: Words that a task trains on in a round, about.
TASK_WORDS = 2_000_000


class Counts(NamedTuple):
    """Counts of the words seen most, by sorted fingerprint; ``number`` is their word number in the network.

    Numbers from ``frequent`` on are spelling classes, with the total weight of their words in ``rest``.
    """

    codes: np.ndarray
    counts: np.ndarray
    number: np.ndarray
    frequent: int
    rest: np.ndarray
    tokens: int
    words: int


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of the lower-cased words with an end after each text, their spelling classes, and bounds."""
    data = LOWER[texts.data]
    words = words_of(Texts(data, texts.offsets))
    spelling = mixed((data[words.starts].astype(np.uint64) << np.uint64(8)) | data[words.ends - 1]) % np.uint64(SPELLINGS)
    ends = words.bounds[1:]
    return np.insert(words.codes, ends, END), np.insert(spelling.astype(np.int64), ends, 0), words.bounds + np.arange(len(words.bounds))


def count_words(docs: DataFrame) -> DataFrame:
    """``code``, ``spelling`` and ``n`` of every distinct token of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slices(batches, "text"):
            codes, spelling, _ = _tokens(texts)
            order = np.argsort(codes)
            codes = codes[order]
            first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
            yield pa.RecordBatch.from_arrays([pa.array(codes[first].view(np.int64)), pa.array(spelling[order[first]]), pa.array(np.diff(np.append(first, len(codes))))], names=["code", "spelling", "n"])

    return docs.select("text").mapInArrow(run, "code long, spelling long, n long").groupBy("code", "spelling").agg(F.sum("n").alias("n"))


def _summary(counts: DataFrame, frequent: int, most: int) -> Counts:
    """Totals of all words, and the counts of the ``most`` frequent ones at most."""
    sizes = np.array([(r["n"], r["words"]) for r in counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).collect()], dtype=np.int64).reshape(-1, 2)
    fits = np.cumsum(sizes[:, 1]) <= most
    least = int(sizes[fits, 0].min()) if fits.any() else 1 << 62
    top = counts.filter(F.col("n") >= least).select("code", "spelling", "n").toArrow()
    codes, spelling, n = (top.column(c).to_numpy() for c in ("code", "spelling", "n"))
    codes = codes.astype(np.int64).view(np.uint64)
    order = np.lexsort((codes, -n))[:frequent]
    weight = np.zeros(SPELLINGS)
    for r in counts.groupBy("spelling").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        weight[r["spelling"]] = r["n"] + 0.1 * r["words"]
    weight -= np.bincount(spelling[order], n[order] + 0.1, SPELLINGS)
    number = frequent + spelling
    number[order] = np.arange(len(order))
    by = np.argsort(codes)
    return Counts(codes[by], n[by], number[by], frequent, np.maximum(weight, 0) + 0.1, int((sizes[:, 0] * sizes[:, 1]).sum()), int(sizes[:, 1].sum()))


def _vocabulary(counts: Counts, classes: int) -> tuple[Vocabulary, np.ndarray]:
    """Frequent words in classes of about equal weight, then one class per spelling."""
    known = counts.number < counts.frequent
    n = np.zeros(counts.frequent)
    n[counts.number[known]] = counts.counts[known]
    share = np.cumsum(np.sqrt(n)) / max(np.sqrt(n).sum(), 1)
    own = np.unique(np.minimum(share * classes, classes - 1).astype(np.int64), return_inverse=True)[1]
    own = np.concatenate([own, own.max(initial=-1) + 1 + np.arange(SPELLINGS)])
    first = np.searchsorted(own, np.arange(own[-1] + 1))
    return Vocabulary(own, first, np.append(first[1:], len(own))), np.concatenate([n, counts.rest])


def _numbered(counts: Counts, codes: np.ndarray, spelling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word number and count of each token; the count is -1 where it isn't among the most frequent."""
    order = np.argsort(codes)
    ordered = codes[order]
    change = np.append(True, ordered[1:] != ordered[:-1])
    distinct = ordered[change]
    at = np.minimum(np.searchsorted(counts.codes, distinct), max(len(counts.codes) - 1, 0))
    known = counts.codes[at] == distinct if len(counts.codes) else np.zeros(len(distinct), bool)
    own = counts.frequent + spelling[order[change]]
    n = np.full(len(distinct), -1)
    own[known], n[known] = counts.number[at[known]], counts.counts[at[known]]
    back = np.empty(len(codes), np.int64)
    back[order] = np.cumsum(change) - 1
    return own[back], n[back]


def learn(docs: DataFrame, counts: Counts, size: int, classes: int, rounds: int, workers: int) -> tuple[Network, Vocabulary]:
    """Train on every row of ``docs`` once, another part of them in each round.

    Each task of a round trains on its documents from the same weights; the weights are averaged
    by words read. There are ``workers`` tasks, or more where they would read over ``TASK_WORDS``.
    """
    spark = docs.sparkSession
    vocabulary, weights = _vocabulary(counts, classes)
    net = new_network(vocabulary, weights, size)
    tasks = max(workers, -(-counts.tokens // (rounds * TASK_WORDS)))
    for number in range(rounds):
        shared = spark.sparkContext.broadcast((tuple(net), tuple(vocabulary), tuple(counts)))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            net, vocabulary, counts = (kind(*x) for kind, x in zip((Network, Vocabulary, Counts), shared.value, strict=True))
            words, sizes = [], []
            before, read = net, 0

            def step() -> None:
                nonlocal net, read
                if words:
                    net = train(net, vocabulary, np.concatenate(words), np.append(0, np.cumsum(np.concatenate(sizes))))
                    read += sum(map(len, words))
                    words.clear()
                    sizes.clear()

            for _, texts in slices(batches, "text"):
                codes, spelling, bounds = _tokens(texts)
                words.append(_numbered(counts, codes, spelling)[0])
                sizes.append(np.diff(bounds))
                if sum(map(len, words)) > 1 << 20:
                    step()
            step()
            if read:
                moved = np.concatenate([(a - b).ravel() for a, b in zip(net, before, strict=True)])
                moved = [moved[i : i + PART].tobytes() for i in range(0, len(moved), PART)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(moved))), pa.array([read] * len(moved)), pa.array(moved, pa.binary())], names=["part", "n", "moved"])

        def total(rows: pa.Table) -> pa.Table:
            n = rows.column("n").to_numpy()
            moved = np.stack([np.frombuffer(b.as_py(), np.float32) for b in rows.column("moved")])
            return pa.table({"part": rows.column("part").slice(0, 1), "moved": pa.array([(n / n.sum() @ moved).astype(np.float32).tobytes()], pa.binary())})

        chosen = docs.filter(F.pmod(F.xxhash64("_id", "text"), F.lit(rounds)) == number)
        moved = chosen.repartition(tasks, F.xxhash64("_id", "text", F.lit(1))).sortWithinPartitions("_id", "text").select("text").mapInArrow(run, "part long, n long, moved binary")
        found = sorted(moved.groupBy("part").applyInArrow(total, "part long, moved binary").collect())
        if found:
            step = np.split(np.frombuffer(b"".join(r["moved"] for r in found), np.float32), np.cumsum([a.size for a in net])[:-1])
            net = Network(*(a + b.reshape(a.shape) for a, b in zip(net, step, strict=True)))
        shared.unpersist()
    return net, vocabulary


def score_texts(docs: DataFrame, learn_from: Column, size: int = 32, frequent: int = 2048, classes: int = 16, most: int = 400_000, rounds: int = 3, workers: int = 24) -> DataFrame:
    """Log10 probability of every text, learning from the rows where ``learn_from`` holds.

    Tokens are the words of a text with A to Z lower-cased, and its end. Per row of ``docs``:
    doc_id, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (each token by its smoothed count) and ``score`` (the network's). NULL texts count as empty.
    Repeated rows are scored alike. Counts of the ``most`` frequent words are sent to all tasks; those
    of rarer words are joined.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "language")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.col("doc_id").alias("_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("_learn"))
    seen = rows.filter("_learn")
    count_words(seen).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    known = _summary(counts, frequent, most)
    shared = spark.sparkContext.broadcast(tuple(map(tuple, (*learn(seen, known, size, classes, rounds, workers), known))))
    below = np.log10(known.tokens + 0.1 * (known.words + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, vocabulary, counts = (kind(*x) for kind, x in zip((Network, Vocabulary, Counts), shared.value, strict=True))
        held: list[tuple] = []

        def finish() -> pa.RecordBatch:
            ids, words, sizes, n_known, logs, codes, times = (list(x) for x in zip(*held, strict=True))
            held.clear()
            bounds = np.append(0, np.cumsum(np.concatenate(sizes)))
            words = np.concatenate(words)
            rest = np.log10(counts.rest)
            outside = np.concatenate([[0], np.cumsum(np.where(words >= counts.frequent, rest[np.maximum(words - counts.frequent, 0)], 0.0))])
            logs = np.concatenate(logs)
            result = score(net, vocabulary, words, bounds) / np.log(10) - (outside[bounds[1:]] - outside[bounds[:-1]])
            columns = [pa.array(np.diff(bounds)), pa.array(np.concatenate(n_known)), pa.array(logs[:, 0] - np.diff(bounds) * below), pa.array(result + logs[:, 1])]
            lists = [pa.concat_arrays(x) for x in (codes, times)]
            return pa.RecordBatch.from_arrays([pa.concat_arrays(ids), *columns, *lists], names=["_id", "n_tokens", "n_known", "base_score", "score", "codes", "times"])

        for part, texts in slices(batches, "text"):
            codes, spelling, bounds = _tokens(texts)
            words, n = _numbered(counts, codes, spelling)
            own = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            logs = np.where(n >= 0, np.log10(np.maximum(n, 0) + 0.1), 0.0)
            sums = np.stack([np.bincount(own, logs, part.num_rows), np.bincount(own, np.where(words >= counts.frequent, logs, 0.0), part.num_rows)], axis=1)
            rare = np.flatnonzero(n < 0)
            order = rare[np.lexsort((codes[rare], own[rare]))]
            change = np.flatnonzero(np.append(True, (codes[order[1:]] != codes[order[:-1]]) | (own[order[1:]] != own[order[:-1]]))[: len(order)])
            cuts = pa.array(np.searchsorted(own[order[change]], np.arange(part.num_rows + 1)).astype(np.int32))
            times = np.diff(np.append(change, len(order)))
            lists = [pa.ListArray.from_arrays(cuts, pa.array(a)) for a in (codes[order[change]].view(np.int64), times)]
            held.append((part.column("_id"), words.astype(np.int32), np.diff(bounds), np.bincount(own[n > 0], minlength=part.num_rows), sums, *lists))
            if sum(len(h[1]) for h in held) > 6 << 20:
                yield finish()
        if held:
            yield finish()

    schema = f"_id {kind}, n_tokens long, n_known long, base_score double, score double, codes array<long>, times array<long>"
    rows.select("_id", "text").mapInArrow(run, schema).withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    rare = scores.select("_row", F.explode(F.arrays_zip("codes", "times")).alias("x")).select("_row", F.col("x.codes").alias("_code"), F.col("x.times").alias("times"))
    n = F.coalesce("n", F.lit(0))
    rare = rare.join(counts.select("code", "n"), F.col("_code") == F.col("code"), "left").groupBy(F.col("_row").alias("_of")).agg(F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("known"), F.sum(F.col("times") * F.log10(n + 0.1)).alias("log"))
    both = scores.join(rare, F.col("_row") == F.col("_of"), "left")
    log = F.coalesce("log", F.lit(0.0))
    return both.select(F.col("_id").alias("doc_id"), "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"), F.lit(known.tokens).cast("long").alias("train_tokens"), (F.col("base_score") + log).alias("base_score"), (F.col("score") + log).alias("score"))


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document; a tenth of them, by a checksum of the id, isn't learned from."""
    found = score_texts(spark.read.parquet(table_path(tables_dir, "documents")), ~held_out(F.col("doc_id")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), *found.columns[1:])
