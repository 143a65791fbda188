"""Quality rules whose cutoffs follow the corpus: quantile sketches per language and source.

A fixed cutoff suits one kind of text. Here every source of every language gets its own upper
limits, taken from mergeable quantile sketches of its documents. The fewer documents a source has,
the more the merged sketches of its language count. Documents beyond a limit are not kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.llm.words import NOT_SPACE, covered, fingerprints, joined, mixed, per_text, room, slices, text_index, windows, words_of
from meterlytics.session import new_work_dir
from meterlytics.sources.tables import table_path

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Measure -> (expression over the statistics, least distance above the upper quartile that counts).
MEASURES = {
    "symbols_per_char": ("n_symbols / greatest(word_chars, 1)", 0.05),
    "repeated_share": ("n_repeat_words / greatest(n_words, 1)", 0.25),
    "dup_lines_per_word": ("n_dup_lines / greatest(n_words, 1)", 0.05),
    "word_length": ("word_chars / greatest(n_words, 1)", 3.0),
}


def _repeats(owner: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks over ``codes``: seen at least twice by its owner; seen earlier by its owner."""
    key = joined(mixed(owner.astype(np.uint64)), codes)
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    later, twice = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:][same]] = True
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return twice, later


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in slices(batches, "text"):
        data, offsets = texts
        words = words_of(texts)
        own = text_index(words.bounds)
        chars = NOT_SPACE[data] & ((data & 0xC0) != 0x80)

        fits = np.flatnonzero(room(words.bounds) >= 3)
        twice, _ = _repeats(own[fits], windows(words.codes, 3)[fits])
        repeated = covered(fits[twice], 3, len(own))

        starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
        starts = starts[starts < len(data)]
        ends = np.append(starts, len(data))[1:]
        ends = ends - (data[ends - 1] == 10)
        full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
        starts, ends = starts[full], ends[full]
        line_own = np.searchsorted(offsets, starts, side="right") - 1
        _, later = _repeats(line_own, fingerprints(data, starts, ends))

        n = part.num_rows
        yield pa.RecordBatch.from_arrays(
            [
                *(part.column(c) for c in ("doc_id", "lang", "source")),
                *map(pa.array, (np.diff(words.bounds), per_text(chars, offsets), per_text(_SYMBOL[data], offsets))),
                pa.array(np.bincount(line_own[later], minlength=n).astype(np.int64)),
                pa.array(np.bincount(own[repeated], minlength=n).astype(np.int64)),
            ],
            names=["doc_id", "lang", "source", *_STATS],
        )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Word, symbol, line and repetition counts of each whole text.

    One row per row of ``docs`` with its doc_id, lang and source. A NULL or empty text has
    zero of everything. Other columns of ``docs`` are left out.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_measure, f"doc_id {kind}, lang string, source string, " + ", ".join(f"{s} long" for s in _STATS))


def group_limits(stats: DataFrame, least_docs: int = 200, spread: float = 3.0, sketch_k: int = 800) -> DataFrame:
    """Upper limits per (lang, source): upper quartile plus ``spread`` times the quartile range.

    Sketches are built per group in partial aggregates, so a source with most of the rows
    costs no more than others. Groups of under ``least_docs`` documents take a mean of their own
    limits and those of the merged sketches of their language. Their own have a weight of
    their documents over ``least_docs``, so limits don't jump when a source grows.
    """
    sketches = stats.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(F.expr(e).cast("double"), F.lit(sketch_k)).alias(m) for m, (e, _) in MEASURES.items()))

    def limits(least: float, m: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(F.col(m), F.lit(q)) for q in (0.25, 0.75))
        return high + F.greatest(spread * (high - low), F.lit(least))

    own = sketches.select("lang", "source", "n", *(limits(least, m).alias(m) for m, (_, least) in MEASURES.items()))
    merged = sketches.groupBy("lang").agg(*(F.kll_merge_agg_double(m, F.lit(sketch_k)).alias(m) for m in MEASURES))
    merged = merged.select(F.col("lang").alias("_lang"), *(limits(least, m).alias(f"_{m}") for m, (_, least) in MEASURES.items()))
    both = own.join(merged, own["lang"].eqNullSafe(merged["_lang"]))
    share = F.col("n") / least_docs
    return both.select("lang", "source", *(F.when(F.col("n") >= least_docs, F.col(m)).otherwise(share * F.col(m) + (1 - share) * F.col(f"_{m}")).alias(f"max_{m}") for m in MEASURES))


def judge(docs: DataFrame, min_words: int = 50, max_repeated_percent: int = 50, **limits) -> DataFrame:
    """Statistics and verdict per document.

    ``base_failed`` marks texts of under ``min_words`` words or with more than
    ``max_repeated_percent`` percent of words in repeated three-word windows. ``kept`` is false
    for those and for documents above any limit of their language and source. NULL languages
    and sources form groups of their own. Each row is judged by itself, so repeated rows get
    the same verdict; an empty table gives an empty result. The statistics are written to the shared
    work folder first, so each text is read once.
    """
    folder = new_work_dir(docs.sparkSession, "statistics")
    text_statistics(docs).write.parquet(folder)
    stats = docs.sparkSession.read.parquet(folder).withColumn("base_failed", F.expr(f"n_words < {int(min_words)} or 100 * n_repeat_words > {int(max_repeated_percent)} * n_words"))
    cut = group_limits(stats.filter(~F.col("base_failed")), **limits).select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *(f"max_{m}" for m in MEASURES))
    rows = stats.join(cut, stats["lang"].eqNullSafe(cut["_lang"]) & stats["source"].eqNullSafe(cut["_source"]), "left")
    inside = " and ".join(f"{e} <= max_{m}" for m, (e, _) in MEASURES.items())
    return rows.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.expr(inside), F.lit(True))).drop("_lang", "_source")


def adaptive_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text statistics and whether it is kept."""
    return judge(spark.read.parquet(table_path(tables_dir, "documents"))).select("doc_id", *_STATS, "base_failed", "kept", "lang", "source", *(f"max_{m}" for m in MEASURES))
