"""Operators that return whole rows leave every other column alone, whatever its name."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterlytics.llm.decontamination import without_items
from meterlytics.llm.jaccard_join import one_of_each
from meterlytics.llm.line_dedup import remove_repeated_chunks
from meterlytics.llm.packing import pack
from meterlytics.llm.quality_model import keep_good, score, train

NAMES = ["_id", "_of", "_marks", "_row", "_at", "_doc", "_label", "_m0", "_first", "_code", "at", "code", "key", "n", "run", "size", "bytes", "label", "score", "links", "class_id", "item_id", "block", "items"]
PASSAGE = "\n".join(f"line {i} of a passage that two texts share" for i in range(12))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, PASSAGE), (2, PASSAGE), (3, None), (4, ""), (5, "one two three four five six seven eight nine ten eleven")]
    return spark.createDataFrame(rows, "doc_id long, text string").select("*", *(F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in NAMES))


def unchanged(found) -> set[int]:
    rows = found.collect()
    assert all(r[c] == f"{c} {r['doc_id']}" for r in rows for c in NAMES)
    return {r["doc_id"] for r in rows}


def test_repeated_lines(docs):
    found = remove_repeated_chunks(docs)
    assert unchanged(found) == {1, 2, 3, 4, 5}
    assert {r["doc_id"] for r in found.filter("removed_chunks > 0").collect()} == {2}


def test_similar_documents(docs):
    assert unchanged(one_of_each(docs)) == {1, 3, 5}


def test_benchmark(spark, docs):
    items = spark.createDataFrame([("a", "one two three four five six seven eight nine ten")], "item_id string, text string")
    assert unchanged(without_items(docs, items)) == {1, 2, 3, 4}


def test_quality(spark, docs):
    machine = train(docs, spark.createDataFrame([(1, 1), (2, 1), (5, 1)], "doc_id long, label int"), ["n"])
    assert {1, 2, 5} <= unchanged(keep_good(docs, machine, ["n"]))
    assert score(docs, machine, ["n"]).count() == 5


def test_packing(docs):
    pieces = docs.select("*", (F.col("doc_id") * 200).alias("length"), F.lit("old").alias("offset"), F.lit("old").alias("sequence_id"))
    found = pack(pieces)
    assert unchanged(found) == {1, 2, 3, 4, 5}
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in found.collect())
    ends: dict[int, int] = {}
    for sequence, offset, length in places:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert len(ends) == 3 and max(ends.values()) <= 1024
