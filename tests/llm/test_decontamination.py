"""Benchmark matches against a plain scan of all windows."""

from __future__ import annotations

import hashlib
import re

from meterlytics.llm.decontamination import contamination, find_items, without_items

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, k=10):
    out = {}
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item_id, t in items:
            b = words(t)
            n = min(k, len(b))
            wanted = {tuple(b[i : i + n]) for i in range(len(b) - n + 1)} if b else set()
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in wanted:
                    hit.update(range(i, i + n))
                    found.add(str(item_id))
        out[doc_id] = (len(w), len(hit), sorted(found))
    return out


def test_matches_plain_scan(spark, odd_texts, tmp_path):
    by = dict(odd_texts)
    long = words(by[12])
    items = [(1, " ".join(long[50:75])), (2, by[7]), (3, by[7].upper()), (4, "w3 w4"), (5, ""), (6, None), (7, "w5"), (8, " ".join(long[2000:2011]) + " unseen words here"), (9, by[9])]
    spark.createDataFrame(odd_texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    want = plain(odd_texts, items)
    got = {r["doc_id"]: r for r in contamination(spark, str(tmp_path)).collect()}
    assert {k: (r["n_words"], r["n_hit"], r["n_items"]) for k, r in got.items()} == {k: (n, h, len(i)) for k, (n, h, i) in want.items()}
    assert all(got[k]["items_sha256"] == hashlib.sha256(",".join(i).encode()).hexdigest() for k, (_, _, i) in want.items())
    assert got[12]["longest"] >= 25

    docs, bench = (spark.read.parquet(f"{tmp_path}/{t}.parquet") for t in ("documents", "benchmark"))
    many = {r["doc_id"]: (r["n_words"], len(r["hits"]), r["items"]) for r in find_items(docs, bench, most_bytes=200).collect()}
    assert many == want
    few = spark.createDataFrame([(1, " ".join(long[50:75]))], "item_id long, text string")
    kept = {r["doc_id"] for r in without_items(docs.withColumn("hits", docs.doc_id), few).collect()}
    assert kept == {k for k, _ in odd_texts} - {12}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert find_items(docs, bench).count() == 0
    assert {(r["n_words"], len(r["hits"])) for r in find_items(some, bench).collect()} == {(2, 0), (0, 0)}


def test_rows_stay_apart_in_any_number_of_blocks(spark):
    items = spark.createDataFrame([(i, f"item{i} has words of its own") for i in range(20)], "item_id long, text string")
    texts = [(None, "item1 has words of its own"), (None, "nothing"), (7, "so item2 has words of its own"), (7, "item3 has words of its own"), (7, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    one, many = (sorted(map(str, find_items(docs, items, most_bytes=b).collect())) for b in (1 << 20, 100))
    assert len(one) == 5 and many == one
