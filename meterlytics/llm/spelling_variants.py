"""Spelling variants: words one edit apart from each other, found with a bit-sliced position index.

The index holds, for each position and letter, the set of words with that letter there, as bits. A
word is looked up letter by letter: one set of words has matched so far without error, others
with one error, which moves the positions after it by none, one forward or one back. Each step
treats 64 words of the index at once.

Two words one edit apart share their first or their second half. So the vocabulary is dealt
into groups by halves of words, and each group gets an index of its own.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlytics.session import new_work_dir

LETTERS = "[A-Za-zÀ-ÿ]+"


def lower_ascii(word: Column) -> Column:
    """``word`` with A to Z in lower case and all else as it is."""
    return F.when(word.rlike("[A-Z]"), F.translate(word, string.ascii_uppercase, string.ascii_lowercase)).otherwise(word)


def word_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters in ``text``, repeats included; NULL texts have none."""
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"({LETTERS})"), 1)
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", lower_ascii(F.col("word")).alias("word"))


def _bits(flags: np.ndarray) -> np.ndarray:
    """The last axis of ``flags`` as bits of 64-bit numbers, lowest first."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    room = -packed.shape[-1] % 8
    return np.pad(packed, [(0, 0)] * (flags.ndim - 1) + [(0, room)]).view("<u8")


class PositionIndex:
    """For each position and letter, the words that have it there. Words are ``short`` letters long or one longer."""

    def __init__(self, words: list[str], short: int):
        self.short = short
        points = np.array([[*map(ord, w.ljust(short + 1, "\0"))] for w in words], np.int32)
        alphabet, codes = np.unique(points, return_inverse=True)
        self.codes = codes.reshape(points.shape)
        self.at = np.stack([_bits(column == np.arange(len(alphabet))[:, None]) for column in self.codes.T])
        self.longer = _bits(points[:, short] != 0)
        self.all = _bits(np.ones(len(words), bool))

    def near(self, queries: np.ndarray, longer: bool, same_start: bool) -> np.ndarray:
        """Bits of the words one edit from each query, a word of the index by number.

        All queries are ``short`` letters long, or all one longer, and then only shorter words count.
        Only words whose first half equals the query's count if ``same_start``, else only others.
        """
        exact = np.broadcast_to(self.all, (len(queries), len(self.all)))
        start = exact
        replaced = missing = np.zeros_like(exact)
        extra = exact  # the other word has a letter that the query lacks
        for i in range(self.short + longer):
            letter = self.codes[queries, i]
            if longer:
                missing = (missing & self.at[i - 1, letter] if i else missing) | exact
            if i < self.short:
                here = self.at[i, letter]
                if not longer:
                    replaced = (replaced & here) | (exact & ~here)
                exact = exact & here
                if not longer:
                    extra = (extra & self.at[i + 1, letter]) | exact
            if i + 1 == self.short // 2:
                start = exact
        found = missing & ~self.longer if longer else (replaced & ~self.longer) | (extra & self.longer)
        return found & (start if same_start else ~start)


def _neighbours(table: pa.Table) -> pa.Table:
    """For each word of a group with words near it: their number and the most frequent one."""
    # Frequent words first, so that the first bit found is the wanted form.
    table = table.sort_by([("n", "descending"), ("word", "ascending")])
    first = {c: table.column(c)[0].as_py() for c in ("tier", "ends", "low", "high")}
    index = PositionIndex(table.column("word").to_pylist(), first["tier"])
    block = table.column("block").to_numpy()
    longer = table.column("size").to_numpy() > first["tier"]
    rows, counts, forms = [], [], []
    for side in {first["low"], first["high"]}:
        other = first["low"] + first["high"] - side
        partners = _bits(block == other)
        for is_longer in (False, True):
            asked = np.flatnonzero((block == side) & (longer == is_longer))
            for part in np.array_split(asked, len(asked) // 512 + 1):
                found = index.near(part, is_longer, not first["ends"]) & partners
                count = np.bitwise_count(found).sum(1, dtype=np.int64)
                hit = np.flatnonzero(count)
                word = np.argmax(found[hit] != 0, axis=1)
                bits = found[hit, word]
                rows.append(part[hit])
                counts.append(count[hit])
                forms.append(word * 64 + np.bitwise_count((bits & -bits) - np.uint64(1)))
    row, form = np.concatenate(rows), np.concatenate(forms).astype(np.int64)
    near = table.take(pa.array(form))
    return pa.table({"word": table.column("word").take(pa.array(row)), "near": pa.array(np.concatenate(counts)), "form": near.column("word"), "form_n": near.column("n")})


def near_words(vocabulary: DataFrame, most: int = 4096) -> DataFrame:
    """``word``, ``n_near``, ``form`` and ``form_n`` for the words of ``vocabulary`` (word, n) with others one edit away.

    ``form`` is the most frequent of those, of equal ones the first in code-point order. Groups
    above ``most`` words are compared in blocks, each pair of blocks in a task of its own.
    """
    size = F.length("word")
    groups = max(1, vocabulary.count() // 5000)
    halves = []
    for tier in (size, size - 1):  # a word meets words of its own length and one longer, and as the longer one shorter ones
        half = F.floor(tier / 2).cast("int")
        halves.append(F.struct(tier.alias("tier"), F.lit(False).alias("ends"), F.substring("word", F.lit(1), half).alias("half")))
        halves.append(F.struct(tier.alias("tier"), F.lit(True).alias("ends"), F.substring("word", size - tier + half + 1, size).alias("half")))
    keys = ["tier", "ends", "part"]
    dealt = vocabulary.select("word", "n", size.alias("size"), F.inline(F.array(*halves))).withColumn("part", F.pmod(F.xxhash64("half"), F.lit(groups))).drop("half")
    sizes = dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    count = F.ceil(F.col("members") / most).cast("int")
    placed = dealt.join(sizes, keys).withColumn("block", F.pmod(F.hash("word"), count)).withColumn("other", F.explode(F.sequence(F.lit(0), count - 1)))
    placed = placed.select("word", "n", "size", *keys, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = placed.groupBy(*keys, "low", "high").applyInArrow(_neighbours, "word string, near long, form string, form_n long")
    best = found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best"))
    return best.select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """``of`` and ``root``: the last word reached from each word of ``forms`` (word, form).

    Each round doubles the number of forms followed. Frequencies at least double from word to form, so few rounds do.
    """
    spark, step, open_ends = forms.sparkSession, 0, 1
    forms.select(F.col("word").alias("of"), F.col("form").alias("root")).write.parquet(f"{folder}/0")
    while open_ends:
        known = spark.read.parquet(f"{folder}/{step}")
        further = known.select(F.col("of").alias("_at"), F.col("root").alias("_next"))
        step += 1
        known.join(further, F.col("root") == F.col("_at"), "left").select("of", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")).write.parquet(f"{folder}/{step}")
        open_ends = spark.read.parquet(f"{folder}/{step}").filter("moved").limit(1).count()
    return spark.read.parquet(f"{folder}/{step}").select("of", "root")


def spelling_variants(words: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """The vocabulary of ``words`` (a row per occurrence in ``word``) with each word's usual form.

    Words with fewer than ``least_letters`` code points or ``least_count`` occurrences are left out, NULL
    ones too. Returns word, ``form`` (the most frequent word one inserted, deleted or replaced code point
    away, if it is at least ``ratio`` (2 or more) times as frequent, else NULL), ``root`` (the last word
    when forms are followed, or the word itself), ``n``, ``n_near`` (words one edit away) and ``form_n``.
    """
    spark, folder = words.sparkSession, new_work_dir(words.sparkSession, "spelling")
    words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter((F.length("word") >= least_letters) & (F.col("n") >= least_count)).write.parquet(f"{folder}/words")
    vocabulary = spark.read.parquet(f"{folder}/words")
    near_words(vocabulary).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near").withColumnRenamed("word", "_word")
    found = vocabulary.join(near, F.col("word") == F.col("_word"), "left").drop("_word")
    usual = F.col("form_n") >= ratio * F.col("n")
    found = found.select("word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("form_n")).alias("form_n"))
    roots = _roots(found.filter("form is not null").select("word", "form"), f"{folder}/roots")
    return found.join(roots, F.col("word") == F.col("of"), "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
