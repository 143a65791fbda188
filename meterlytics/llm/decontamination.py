"""Benchmark texts inside training documents, found with suffix arrays of the documents.

The documents are cut into shards of a few megabytes. A shard's suffix array sorts all word
positions by the text that follows them, so one binary search per benchmark suffix and word
narrows down where it occurs. Text with a word that no benchmark item holds can't be part of
a match, so it is left out of the array: the array stays small on most corpora and is complete
on all of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.llm.words import ALNUM, LOWER, Texts, Words, covered, slices, text_index, texts_of, words_of
from meterlytics.session import new_work_dir
from meterlytics.sources.tables import table_path


class Items(NamedTuple):
    """Benchmark items as one run of word numbers, each item followed by -1.

    ``vocabulary`` has the sorted word fingerprints, ``starts`` and ``sizes`` say where items lie,
    and ``ids`` lists the ids of the items that have this word sequence.
    """

    vocabulary: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    ids: list[list[str]]


class Matches(NamedTuple):
    """Maximal verbatim matches: text, first word in it, item, length in words."""

    text: np.ndarray
    start: np.ndarray
    item: np.ndarray
    length: np.ndarray


def lower_words(texts: Texts) -> Words:
    """Runs of letters and digits with A to Z lower-cased."""
    return words_of(Texts(LOWER[texts.data], texts.offsets), ALNUM)


def items_of(ids: list[str], texts: pa.Array) -> Items:
    words = lower_words(texts_of(texts))
    same: dict[bytes, list[str]] = defaultdict(list)
    for i, name in enumerate(ids):
        if words.bounds[i] < words.bounds[i + 1]:
            same[words.codes[words.bounds[i] : words.bounds[i + 1]].tobytes()].append(name)
    codes = [np.frombuffer(k, np.uint64) for k in same]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *codes]))
    sizes = np.array([len(c) for c in codes], dtype=np.int64)
    numbers = [np.append(np.searchsorted(vocabulary, c), -1) for c in codes]
    return Items(vocabulary, np.concatenate([np.zeros(0, np.int64), *numbers]).astype(np.int64), np.cumsum(np.append(0, sizes + 1))[:-1], sizes, list(same.values()))


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions of ``text`` in the order of the text from there on; by prefix doubling."""
    _, rank = np.unique(text, return_inverse=True)
    order, width, n = np.argsort(rank, kind="stable"), 1, len(text)
    while n and rank[order[-1]] < n - 1:
        after = np.zeros(n, np.int64)
        after[: max(n - width, 0)] = rank[width:] + 1
        key = rank.astype(np.int64) * (n + 1) + after
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.append(0, ranked[1:] != ranked[:-1]))
        width *= 2
    return order


def _narrow(text: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, word: np.ndarray, past: bool) -> np.ndarray:
    """Per range ``low:high`` of the suffix array, the first place whose word at ``depth`` is not below
    ``word`` (with ``past``, above it)."""
    low, high = low.copy(), high.copy()
    while (live := low < high).any():
        middle = (low + high) // 2
        found = text[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(text) - 1)]
        right = live & ((found <= word) if past else (found < word))
        low = np.where(right, middle + 1, low)
        high = np.where(live & ~right, middle, high)
    return low


def search(texts: Texts, items: Items, window: int) -> tuple[Words, Matches]:
    """All maximal matches of ``window`` words or more, and of whole shorter items."""
    words = lower_words(texts)
    none = np.zeros(0, np.int64)
    if not len(items.words) or not len(words.codes):
        return words, Matches(none, none, none, none)
    number = np.minimum(np.searchsorted(items.vocabulary, words.codes), len(items.vocabulary) - 1)
    known = items.vocabulary[number] == words.codes

    own = text_index(words.bounds)
    cut = np.flatnonzero(np.append(True, (known[1:] != known[:-1]) | (own[1:] != own[:-1])))
    size = np.diff(np.append(cut, len(known)))
    long = known[cut] & (size >= min(window, items.sizes.min()))
    cut, size = cut[long], size[long]
    if not len(cut):
        return words, Matches(none, none, none, none)
    # Runs of known words, each followed by -2, which no item holds.
    place = np.repeat(cut - np.append(0, np.cumsum(size + 1)[:-1]), size + 1) + np.arange((size + 1).sum())
    text = number[np.minimum(place, len(number) - 1)]
    text[np.cumsum(size + 1) - 1] = -2
    order = suffix_array(text)

    suffix = np.flatnonzero(items.words >= 0)
    item = np.searchsorted(items.starts, suffix, side="right") - 1
    need = np.where(items.sizes[item] < window, items.sizes[item], window)
    suffix, item, need = (a[items.starts[item] + items.sizes[item] - suffix >= need] for a in (suffix, item, need))
    low, high = np.zeros(len(suffix), np.int64), np.full(len(suffix), len(order))
    hits = []
    for depth in range(window):
        word = items.words[suffix + depth]
        low, high = _narrow(text, order, low, high, depth, word, False), _narrow(text, order, low, high, depth, word, True)
        done = (need == depth + 1) & (low < high)
        if done.any():
            times = (high - low)[done]
            at = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low[done], times)
            hits.append(np.stack([place[order[at]], *(np.repeat(a[done], times) for a in (suffix, item, need))]))
        live = (low < high) & (need > depth + 1)
        suffix, item, need, low, high = (a[live] for a in (suffix, item, need, low, high))
        if not len(suffix):
            break
    if not hits:
        return words, Matches(none, none, none, none)
    start, suffix, item, need = np.concatenate(hits, axis=1)
    # Windows that follow each other in both texts are one longer match.
    by = np.lexsort((start, start - suffix, item))
    start, suffix, item, need = start[by], suffix[by], item[by], need[by]
    first = np.flatnonzero(np.append(True, (item[1:] != item[:-1]) | (np.diff(start) != 1) | (np.diff(suffix) != 1) | (own[start[1:]] != own[start[:-1]])))
    last = np.append(first[1:], len(start)) - 1
    return words, Matches(own[start[first]], start[first], item[first], start[last] - start[first] + need[first])


def _blocks(benchmark: DataFrame, most_bytes: int) -> list[Broadcast]:
    """The items in blocks of about ``most_bytes`` of text, each sent to every task once."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("id"), F.col("text").cast("string").alias("text")).filter("text is not null")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-total // most_bytes) or 1
    spark = benchmark.sparkSession
    found = []
    for k in range(count):
        part = rows.filter(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == k).toArrow()
        ids = ["" if i is None else i for i in part.column("id").to_pylist()]
        found.append(spark.sparkContext.broadcast(tuple(items_of(ids, part.column("text")))))
    return found


def find_items(docs: DataFrame, benchmark: DataFrame, window: int = 10, most_bytes: int = 64 << 20) -> DataFrame:
    """Per document: ``n_words``, ``hits`` (words inside matches), ``items`` and the longest match.

    A match is ``window`` consecutive words of an item, or all words of a shorter one. NULL and
    empty texts have no words. ``longest_start`` is NULL without a match; of equally long matches
    the first counts. Every row is judged by itself, also with a repeated or NULL doc_id. The
    benchmark is searched in blocks of ``most_bytes``; with more than one, the rows are first
    stored with numbers of their own, by which the findings are put together.
    """

    def search_block(block: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, texts in slices(batches, "text"):
                words, found = search(texts, Items(*block.value), window)
                hit = np.flatnonzero(covered(found.start, found.length, len(words.codes)))
                own = text_index(words.bounds)
                n = part.num_rows
                items: list[set[str]] = [set() for _ in range(n)]
                for i, item in set(zip(found.text.tolist(), found.item.tolist(), strict=True)):
                    items[i].update(Items(*block.value).ids[item])
                longest, start = np.zeros(n, np.int64), [None] * n
                for k in np.lexsort((-found.start, found.length)):
                    i = found.text[k]
                    longest[i], start[i] = found.length[k], int(found.start[k] - words.bounds[i])
                places = np.split(hit - words.bounds[own[hit]], np.searchsorted(hit, words.bounds[1:-1]))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keys), pa.array(np.diff(words.bounds)), pa.array(places, pa.list_(pa.int64())), pa.array([sorted(x) for x in items], pa.list_(pa.string())), pa.array(longest), pa.array(start, pa.int64())],
                    names=[*keys, "n_words", "hits", "items", "longest", "longest_start"],
                )

        kinds = "".join(f"{c} {rows.schema[c].dataType.simpleString()}, " for c in keys)
        return rows.mapInArrow(run, f"{kinds}n_words long, hits array<long>, items array<string>, longest long, longest_start long")

    rows, keys = docs.select("doc_id", F.col("text").cast("string").alias("text")), ["doc_id"]
    blocks = _blocks(benchmark, most_bytes)
    if len(blocks) == 1:
        return search_block(blocks[0])
    folder = new_work_dir(docs.sparkSession, "rows")
    rows.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    rows, keys = docs.sparkSession.read.parquet(folder), ["row", "doc_id"]
    found = [search_block(b) for b in blocks]
    merged = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hits", "items")]
    best = F.max(F.struct("longest", (-F.col("longest_start")).alias("at")))
    return reduce(DataFrame.unionAll, found).groupBy("row", "doc_id").agg(F.max("n_words").alias("n_words"), *merged, best["longest"].alias("longest"), (-best["at"]).alias("longest_start")).drop("row")


def without_items(docs: DataFrame, benchmark: DataFrame, window: int = 10, most_bytes: int = 64 << 20) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text has no match of a benchmark item."""
    for block in _blocks(benchmark, most_bytes):

        def clean(batches: Iterator[pa.RecordBatch], block: Broadcast = block) -> Iterator[pa.RecordBatch]:
            for part, texts in slices(batches, "text"):
                bad = np.zeros(part.num_rows, bool)
                bad[search(texts, Items(*block.value), window)[1].text] = True
                yield part.filter(pa.array(~bad))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its count of words and items from the benchmark."""
    docs, benchmark = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "benchmark"))
    found = find_items(docs, benchmark)
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        "longest",
        "longest_start",
    )
