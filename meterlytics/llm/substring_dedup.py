"""Removal of passages that occur earlier in the corpus, found with suffix automata.

Comparing every document with the automata of the whole corpus would grow with its square. Each
window of words has an anchor instead: the smallest hash among its short n-grams, equal in equal
windows. The first document with an anchor is the reference for all windows that share it. The
reference passages become suffix automata, and other documents are read only against those whose
anchors they hold. An automaton with many readers is built in several tasks, each with
a part of them. Windows that a reference lacks may still be shared by later documents; these
few are compared by their fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.llm.words import Words, covered, mixed, room, slices, texts_of, windows, words_of
from meterlytics.session import new_work_dir
from meterlytics.sources.tables import table_path

GRAM = 5
#: Words of a reference that share an automaton, and windows that one task reads against it.
BLOCK, READERS = 1 << 15, 25_000


class Automaton:
    """Suffix automaton of word sequences: knows every run of words in what was added."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends = 0

    def add(self, words: list[int]) -> list[int]:
        """Add a sequence; for each word, how many words up to it occurred before."""
        following, link, length = self.next, self.link, self.length
        last, seen = 0, []
        self.ends += 1
        for c in [-self.ends, *words]:  # a mark of its own keeps matches inside one sequence
            new = len(following)
            following.append({})
            length.append(length[last] + 1)
            p = last
            while p >= 0 and c not in following[p]:
                following[p][c] = new
                p = link[p]
            if p < 0:
                link.append(0)
            else:
                q = following[p][c]
                if length[q] != length[p] + 1:
                    copy = len(following)
                    following.append(dict(following[q]))
                    length.append(length[p] + 1)
                    link.append(copy)
                    link.append(link[q])
                    link[q] = copy
                    while p >= 0 and following[p].get(c) == q:
                        following[p][c] = copy
                        p = link[p]
                else:
                    link.append(q)
            last = new
            seen.append(length[link[new]])
        return seen[1:]

    def match(self, words: list[int]) -> list[int]:
        """For each word, how many words up to it are a run in what was added."""
        following, link, length = self.next, self.link, self.length
        state, size, found = 0, 0, []
        for c in words:
            while state and c not in following[state]:
                state = link[state]
                size = length[state]
            if c in following[state]:
                state = following[state][c]
                size += 1
            found.append(size)
        return found


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``width`` neighbouring values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = pick(values[:-step], values[step:]) if len(values) > step else values[:0]
        size += step
    return values


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor of the window that starts at each word, and which words start one."""
    starts = np.flatnonzero(room(words.bounds) >= window)
    return _slide(mixed(windows(words.codes, GRAM)), window - GRAM + 1, np.minimum)[starts], starts


def _anchor_places(rows: DataFrame, window: int) -> DataFrame:
    """``anchor``, ``_id`` and ``at`` of every n-gram that is the anchor of a window around it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "text"):
            words = words_of(texts)
            grams = mixed(windows(words.codes, GRAM))
            anchors, starts = _anchors(words, window)
            highest, width = np.zeros(len(words.codes) + 2 * window, np.uint64), window - GRAM + 1
            highest[starts + width - 1] = anchors
            # A gram is an anchor if the highest anchor of all windows around it is itself.
            at = np.flatnonzero(_slide(highest, width, np.maximum)[: len(grams)] == grams)
            own = np.searchsorted(words.bounds, at, side="right") - 1
            yield pa.RecordBatch.from_arrays([pa.array(grams[at].view(np.int64)), part.column("_id").take(pa.array(own)), pa.array(at - words.bounds[own])], names=["anchor", "_id", "at"])

    return rows.mapInArrow(run, f"anchor long, _id {rows.schema['_id'].dataType.simpleString()}, at long")


def _passages(rows: DataFrame, window: int) -> DataFrame:
    """Runs of windows whose anchors have the same reference, with their text."""
    kind = rows.schema["_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "text"):
            words = words_of(texts)
            anchors, starts = _anchors(words, window)
            places = part.column("places")
            flat, ends = places.flatten(), places.offsets.to_numpy() - places.offsets[0].as_py()
            known, reference, block, tasks = (flat.field(c) for c in ("anchor", "reference", "block", "tasks"))
            text_of = np.searchsorted(words.bounds, starts, side="right") - 1
            owner = np.repeat(np.arange(part.num_rows), np.diff(ends)).astype(np.uint64)
            code = mixed(known.to_numpy().view(np.uint64) + mixed(owner))  # one number for text and anchor
            order = np.argsort(code)
            wanted = mixed(anchors + mixed(text_of.astype(np.uint64)))
            at = np.minimum(np.searchsorted(code[order], wanted), max(len(code) - 1, 0))
            shared = code[order][at] == wanted if len(code) else np.zeros(len(wanted), bool)
            starts, text_of, at = starts[shared], text_of[shared], order[at[shared]]
            if not len(starts):
                continue
            group = pc.rank(reference, tiebreaker="dense").to_numpy().astype(np.int64) * (1 << 32) + block.to_numpy()
            cut = np.flatnonzero(np.append(True, (np.diff(starts) != 1) | (np.diff(text_of) != 0) | (np.diff(group[at]) != 0)))
            first, last = starts[cut], starts[np.append(cut[1:], len(starts)) - 1]
            raw = texts.data.tobytes()
            text = [raw[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[last + window - 1].tolist(), strict=True)]
            own, chosen = text_of[cut], pa.array(at[cut])
            yield pa.RecordBatch.from_arrays([reference.take(chosen), block.take(chosen), tasks.take(chosen), *(part.column(c).take(pa.array(own)) for c in ("_id", "version")), pa.array(first - words.bounds[own]), pa.array(text)], names=["reference", "block", "tasks", "_id", "version", "at", "text"])

    return rows.mapInArrow(run, f"reference {kind}, block long, tasks long, _id {kind}, version long, at long, text string")


def _read(window: int):
    """Which windows of sorted passages occur earlier; those unknown to their reference by fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, automaton, before = None, Automaton(), None
        for batch in batches:
            if not batch.num_rows:
                continue
            words = words_of(texts_of(batch.column("text")))
            groups = list(zip(*(batch.column(c).to_pylist() for c in ("reference", "block", "task")), strict=True))
            later, versions, starts = (batch.column(c).to_pylist() for c in ("later", "version", "at"))
            row, at, size, code = [], [], [], []

            def mark(i: int, start: int, seen: np.ndarray) -> None:
                edge = np.flatnonzero(np.diff(np.concatenate([[0], seen, [0]])))
                for a, b in zip(edge[::2].tolist(), edge[1::2].tolist(), strict=True):
                    row.append(i)
                    at.append(start + a)
                    size.append(b - a)
                    code.append(None)

            for i, key in enumerate(groups):
                if key != group:
                    group, automaton, before = key, Automaton(), None
                own = words.codes[words.bounds[i] : words.bounds[i + 1]]
                if later[i]:
                    seen = np.array(automaton.match(own.tolist())[window - 1 :]) >= window
                    mark(i, starts[i], seen)
                    new = np.flatnonzero(~seen)
                    row += [i] * len(new)
                    at += (starts[i] + new).tolist()
                    size += [1] * len(new)
                    code += windows(own, window)[new].view(np.int64).tolist()
                    continue
                if (versions[i], starts[i]) == before:
                    continue  # the same passage of an equal row
                before = versions[i], starts[i]
                # Parts that the reference repeats itself aren't added again, so that a long text of
                # one phrase has a small automaton.
                for start in range(0, len(own) - window + 1, 1024):
                    part = own[start : start + 1024 + window - 1].tolist()
                    seen = np.array(automaton.match(part)[window - 1 :]) >= window
                    if not seen.all():
                        seen = np.array(automaton.add(part)[window - 1 :]) >= window
                    if key[2] == 0:
                        mark(i, starts[i] + start, seen)
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(row, pa.int64())) for c in ("_id", "version")), pa.array(at, pa.int64()), pa.array(size, pa.int64()), pa.array(code, pa.int64())], names=["_id", "version", "at", "size", "code"])

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by a space) per row.

    A word goes if a run of ``window`` words around it also starts earlier: in a smaller doc_id, or
    before it in the same text. Runs are judged on the texts as given. NULL, empty and shorter texts
    lose nothing. Rows without doc_id are returned whole. Rows with equal doc_id and text count as one
    document; other texts under the same doc_id are documents of their own, in the order of a hash.
    ``window`` must be more than five.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "passages")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.col("doc_id").alias("_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    version = F.xxhash64("text").alias("version")
    anchors = _anchor_places(rows.filter("_id is not null"), window)
    first = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("_id", "at")).alias("first")).filter("n > 1")
    first = first.select(F.col("anchor").alias("_anchor"), "n", F.col("first._id").alias("reference"), F.floor(F.col("first.at") / BLOCK).alias("block"))
    first.write.parquet(f"{folder}/anchors")
    first = spark.read.parquet(f"{folder}/anchors")
    sizes = first.groupBy(F.col("reference").alias("_r"), F.col("block").alias("_b")).agg(F.ceil(F.sum("n") * window / 2 / READERS).alias("tasks"))
    first = first.join(sizes, (F.col("reference") == F.col("_r")) & (F.col("block") == F.col("_b"))).drop("_r", "_b", "n")
    places = anchors.join(first, F.col("anchor") == F.col("_anchor")).groupBy(F.col("_id").alias("_of")).agg(F.collect_set(F.struct("anchor", "reference", "block", "tasks")).alias("places"))

    passages = _passages(rows.join(places, F.col("_id") == F.col("_of")).select("_id", version, "text", "places"), window)
    later = F.col("_id") != F.col("reference")
    task = F.when(later, F.array(F.pmod(F.xxhash64("_id"), F.col("tasks")))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1))
    passages = passages.select("reference", "block", F.explode(task).alias("task"), later.alias("later"), "_id", "version", "at", "text")
    found = passages.repartition("reference", "block", "task").sortWithinPartitions("reference", "block", "task", "later", "_id", "version", "at").mapInArrow(_read(window), f"_id {kind}, version long, at long, size long, code long")
    found.write.parquet(f"{folder}/windows")
    found = spark.read.parquet(f"{folder}/windows")

    unknown = found.filter("code is not null")
    shared = unknown.groupBy(F.col("code").alias("_code")).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("_id", "version", "at")).alias("first")).filter("n > 1")
    repeated = unknown.join(shared, F.col("code") == F.col("_code")).filter(F.struct("_id", "version", "at") > F.col("first")).select("_id", "version", "at", "size")
    marks = found.filter("code is null").select("_id", "version", "at", "size").union(repeated).groupBy(F.col("_id").alias("_of"), F.col("version").alias("_version")).agg(F.collect_list(F.struct("at", "size")).alias("marks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "text"):
            words = words_of(texts)
            marks = part.column("marks")
            flat, own = marks.flatten(), np.repeat(np.arange(part.num_rows), np.diff(marks.offsets.to_numpy()))
            at, size = flat.field("at").to_numpy() + words.bounds[own], flat.field("size").to_numpy()
            inside = at + size + window - 1 <= words.bounds[own + 1]
            gone = covered(at[inside], size[inside] + window - 1, len(words.codes))
            keep = np.flatnonzero(~gone)
            # Each kept word with a space after it, but for the last one of a text.
            length = words.ends[keep] - words.starts[keep] + 1
            stop = np.cumsum(length)
            take = np.arange(stop[-1] if len(stop) else 0) + np.repeat(words.starts[keep] - stop + length, length)
            text = np.append(texts.data, np.uint8(32))[take]
            text[stop - 1] = 32
            ends = np.append(0, stop)[np.searchsorted(keep, words.bounds)]
            kept = [text[a : max(a, b - 1)].tobytes().decode() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            n = np.diff(words.bounds)
            yield pa.RecordBatch.from_arrays([part.column("_id"), pa.array(n), pa.array(n - np.diff(np.searchsorted(keep, words.bounds))), pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    marked = rows.join(marks, (F.col("_id") == F.col("_of")) & (F.xxhash64("text") == F.col("_version")), "left").select("_id", "text", F.coalesce("marks", F.array().cast("array<struct<at:bigint,size:bigint>>")).alias("marks"))
    return marked.mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept string")


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words without passages that occur earlier, as a count and a checksum."""
    found = remove_repeated_passages(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
