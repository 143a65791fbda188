"""Similar documents against a comparison of all pairs; all texts are made up."""

from __future__ import annotations

import random
import re
from itertools import combinations

from meterlytics.llm.jaccard_join import one_of_each, similar_documents


def plain(docs):
    sets = {}
    for i, t in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))}
    links, root = dict.fromkeys(sets, 0), {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    return {i: (root[i], links[i]) for i in sets}


def test_all_pairs(spark, odd_texts):
    rng = random.Random(2)
    docs = list(odd_texts)
    for base in range(3):  # chains of small changes, and one large group of different near copies
        words = [str(rng.randrange(10**6)) for _ in range(150)]
        for k in range(8 if base else 70):
            if not base:
                new = list(words)
                for _ in range(2):
                    new[rng.randrange(150)] = f"n{k}"
            else:
                words[rng.randrange(150)] = f"c{k}"
                new = list(words)
            docs.append((1000 * (base + 1) + k, " ".join(new)))
    rows = spark.createDataFrame([(i, t, i) for i, t in docs], "doc_id long, text string, code long")
    want = plain(docs)
    for most in (128, 16):
        got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similar_documents(rows, most=most).collect()}
        assert got == want
    twice = rows.union(rows.limit(5)).union(rows.limit(1).selectExpr("cast(null as long)", "text", "code"))
    repeated = rows.union(rows.filter("doc_id % 3 = 0")).union(rows.filter("doc_id % 9 = 0"))
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similar_documents(repeated, most=32).collect()} == want
    kept = [r["doc_id"] for r in one_of_each(twice).collect()]
    assert set(kept) == {None} | {i for i, (root, _) in want.items() if i == root}


def test_no_links(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert similar_documents(spark.createDataFrame([(5, "a")], "doc_id long, text string")).collect()[0][:] == (5, 5, 0)
