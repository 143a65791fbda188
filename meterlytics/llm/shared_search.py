"""Ranked search for many queries at once, which share the work of their common terms.

Terms that many queries have together are added up once for each document. Queries are then
sums of such shared sums and of terms of their own. What is shared forms a directed graph: a shared
sum can be part of a larger one.

Scores are a form of BM25 in whole numbers, so they don't depend on the order of additions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlytics.llm.words import ALNUM, LOWER, Texts, Words, slices, text_index, texts_of, words_of
from meterlytics.session import new_work_dir
from meterlytics.sources.tables import table_path

#: Values that a task holds for the terms and shared sums of the documents it scores together.
HELD = 4 << 20


class Plan(NamedTuple):
    """Sums of terms. Numbers below ``terms`` are terms, those above it shared sums of two earlier numbers.

    ``levels`` are the shared sums whose parts are known after the level before, as number and two
    parts each. Query i adds up ``members[bounds[i]:bounds[i + 1]]``.
    """

    terms: int
    levels: list[np.ndarray]
    members: np.ndarray
    bounds: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Each query's sum for each column of ``values``, which has a row per term."""
        held = np.zeros((self.terms + sum(map(len, self.levels)), values.shape[1]), np.int64)
        held[: self.terms] = values
        for number, one, other in (level.T for level in self.levels):
            held[number] = held[one] + held[other]
        out = np.zeros((len(self.bounds) - 1, values.shape[1]), np.int64)
        full = np.flatnonzero(np.diff(self.bounds))
        if len(full):
            out[full] = np.add.reduceat(held[self.members], self.bounds[full], axis=0)
        return out


def shared_plan(queries: list[np.ndarray], terms: int, frequent: int = 1024, least: int = 3) -> Plan:
    """A plan for queries given as term numbers, repeats included.

    The two numbers that most queries have together become a shared sum, again and again, until
    fewer than ``least`` queries share one. Only the ``frequent`` most common terms take part.
    """
    use = np.bincount(np.concatenate([np.unique(q) for q in queries] or [np.zeros(0, int)]), minlength=terms)
    common = np.argsort(-use, kind="stable")[:frequent]
    common = common[use[common] >= least]
    column = np.full(terms, -1)
    column[common] = np.arange(len(common))
    own: list[list[int]] = []
    has = np.zeros((len(queries), 3 * len(common) + 1), np.float32)
    for i, q in enumerate(queries):
        once, first = np.unique(q, return_index=True)
        has[i, column[once[column[once] >= 0]]] = 1
        again = np.ones(len(q), bool)
        again[first] = column[once] < 0
        own.append(q[again].tolist())
    together = has.T @ has
    np.fill_diagonal(together, 0)
    partner, number, parts, level = together.argmax(1), common.tolist(), [], np.zeros(has.shape[1], int)
    while len(number) < has.shape[1]:
        a = int(np.argmax(together[np.arange(len(partner)), partner]))
        b, new = int(partner[a]), len(number)
        if together[a, b] < least:
            break
        both = has[:, a] * has[:, b]
        has[:, new] = both
        has[:, [a, b]] -= both[:, None]
        number.append(terms + len(parts))
        level[new] = max(level[a], level[b]) + 1
        parts.append((level[new], number[new], number[a], number[b]))
        for x in (a, b, new):
            together[x] = together[:, x] = has[:, x] @ has
            together[x, x] = 0
        stale = np.flatnonzero((partner == a) | (partner == b))
        partner[stale] = together[stale].argmax(1)
        partner[[a, b, new]] = together[[a, b, new]].argmax(1)
        partner = np.where(together[:, new] > together[np.arange(len(partner)), partner], new, partner)
    for i, x in zip(*np.nonzero(has), strict=True):
        own[i].append(number[x])
    made = np.array(parts, np.int64).reshape(-1, 4)
    levels = [made[made[:, 0] == n, 1:] for n in range(1, int(level.max(initial=0)) + 1)]
    return Plan(terms, levels, np.array([x for q in own for x in q], np.int64), np.cumsum([0, *map(len, own)]))


def terms_of(texts: Texts) -> Words:
    """Runs of digits, letters and characters outside ASCII, A to Z in lower case."""
    return words_of(Texts(LOWER[texts.data], texts.offsets), ALNUM)


def _ints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.astype(np.int32)))


def _term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``_doc``, ``n`` (all its terms), ``terms`` (numbers in ``vocabulary``) and how often each occurs; documents without terms are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "text"):
            words = terms_of(texts)
            at = np.minimum(np.searchsorted(vocabulary, words.codes), len(vocabulary) - 1)
            known = vocabulary[at] == words.codes
            pairs, times = np.unique(text_index(words.bounds)[known] * len(vocabulary) + at[known], return_counts=True)
            bounds = np.searchsorted(pairs, np.arange(part.num_rows + 1) * len(vocabulary))
            n = np.diff(words.bounds)
            found = pa.RecordBatch.from_arrays([part.column("_doc"), pa.array(n), _ints(pairs % len(vocabulary), bounds), _ints(times, bounds)], names=["_doc", "n", "terms", "times"])
            yield found.filter(pa.array(n > 0))

    return docs.mapInArrow(run, f"_doc {docs.schema['_doc'].dataType.simpleString()}, n long, terms array<int>, times array<int>")


def _best(counted: DataFrame, plan: Plan, weights: np.ndarray, documents: int, total: int, top: int) -> DataFrame:
    """The ``top`` documents of each query (``item``, its number) in every partition."""
    order = [("item", "ascending"), ("score", "descending"), ("_doc", "ascending")]
    together = max(1, HELD // (plan.terms + sum(map(len, plan.levels))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least, best = np.ones(len(plan.bounds) - 1, np.int64), None
        for batch in batches:
            for start in range(0, batch.num_rows, together):
                part = batch.slice(start, together)
                # Python's whole numbers: this product may pass 64 bits in a large corpus.
                length = np.array([25 + 75 * n * documents // total for n in part.column("n").to_pylist()])
                row = np.repeat(np.arange(part.num_rows), part.column("terms").value_lengths().to_numpy())
                term, times = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                values = np.zeros((plan.terms, part.num_rows), np.int64)
                values[term, row] = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[row]))
                scores = plan.sums(values)
                item, row = np.nonzero(scores >= least[:, None])
                if len(item):
                    new = pa.table({"item": item, "score": scores[item, row], "_doc": part.column("_doc").take(pa.array(row))})
                    best = (new if best is None else pa.concat_tables([best, new])).sort_by(order)
                    item = best.column("item").to_numpy()
                    place = np.arange(len(item)) - np.searchsorted(item, item)
                    best = best.filter(pa.array(place < top))
                    last = np.flatnonzero(place == top - 1)
                    least[item[last]] = best.column("score").to_numpy()[place[place < top] == top - 1]
        if best is not None:
            yield from best.combine_chunks().to_batches()

    return counted.mapInArrow(run, f"item long, score long, _doc {counted.schema['_doc'].dataType.simpleString()}")


def search(docs: DataFrame, items: DataFrame, top: int = 10, block_bytes: int = 1 << 20) -> DataFrame:
    """The ``top`` best documents for each text of ``items``: item_id, rank (from 1), doc_id and score.

    A document scores for each term of the item that it holds, repeats in the item included. Rare terms
    count more, and so do those that are frequent in a short document. Equal scores are ranked by doc_id.
    Documents without a common term aren't returned, so NULL and empty texts never are. Every row of
    ``docs`` is a document of its own, and equal rows of ``items`` are one item.

    Items are handled in blocks of about ``block_bytes`` of text, each of which reads the documents once.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "search")
    asked = items.select("item_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).distinct()
    asked.withColumn("item", F.monotonically_increasing_id()).write.parquet(f"{folder}/items")
    asked = spark.read.parquet(f"{folder}/items")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    texts = docs.select(F.col("doc_id").alias("_doc"), F.col("text").cast("string").alias("text"))
    found = None
    for number in range(blocks):
        block = asked.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == number).select("item", "text").orderBy("item").toArrow()
        words = terms_of(texts_of(block.column("text")))
        vocabulary, term = np.unique(words.codes, return_inverse=True)
        if not len(vocabulary):
            continue
        plan = shared_plan([term[i:j] for i, j in zip(words.bounds[:-1], words.bounds[1:], strict=True)], len(vocabulary))
        _term_counts(texts, vocabulary).write.parquet(f"{folder}/counts/{number}")
        counted = spark.read.parquet(f"{folder}/counts/{number}")
        documents, total = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
        held = np.zeros(len(vocabulary), np.int64)
        for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[r["term"]] = r["count"]
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        _best(counted, plan, weights, documents, total or 1, top).write.parquet(f"{folder}/best/{number}")
        part = spark.read.parquet(f"{folder}/best/{number}")
        names = spark.createDataFrame([(i, x) for i, x in enumerate(block.column("item").to_pylist())], "_at long, _item long")
        part = part.join(names, F.col("item") == F.col("_at")).select("_item", "score", "_doc")
        found = part if found is None else found.union(part)
    if found is None:
        found = texts.limit(0).select(F.lit(0).cast("long").alias("_item"), F.lit(0).cast("long").alias("score"), "_doc")
    order = [F.desc("score"), F.asc_nulls_last("_doc")]
    # First within a share of the partitions' results, so that no task holds those of all partitions.
    share = found.withColumn("_share", F.pmod(F.xxhash64("_doc"), F.lit(64)))
    share = share.withColumn("_place", F.row_number().over(Window.partitionBy("_item", "_share").orderBy(*order))).filter(F.col("_place") <= top)
    ranked = share.withColumn("rank", F.row_number().over(Window.partitionBy("_item").orderBy(*order))).filter(F.col("rank") <= top)
    return ranked.join(asked.select("item", "item_id"), F.col("_item") == F.col("item")).select("item_id", "rank", F.col("_doc").alias("doc_id"), "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark text best."""
    docs, items = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    return search(docs, items)
