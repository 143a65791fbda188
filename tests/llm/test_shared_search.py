"""Search with shared sums against scoring every document for every query; all texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from meterlytics.llm.shared_search import search, shared_plan

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def expected(docs, items, top):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 100 - 75 + 75 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, i))
        rows += [(item, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


def test_plan_keeps_every_sum():
    rng = np.random.default_rng(1)
    queries = [np.concatenate([rng.choice(12, 6), rng.choice(80, 5)]) for _ in range(60)] + [np.zeros(0, int), np.array([3, 3, 3])]
    plan = shared_plan(queries, 80)
    values = rng.integers(0, 10**9, (80, 7))
    assert (plan.sums(values) == np.array([values[q].sum(0) for q in queries])).all()
    # Shared sums save more additions than they cost.
    assert len(plan.members) + sum(map(len, plan.levels)) < sum(map(len, queries)) - 50
    assert len(shared_plan([], 0).bounds) == 1


def test_against_scoring_all(spark, odd_texts):
    rng = random.Random(9)
    common, rare = [f"c{i}" for i in range(30)], [f"r{i}" for i in range(400)]
    text = lambda n: " ".join(rng.choice(common if rng.random() < 0.6 else rare).title() for _ in range(n))
    docs = odd_texts + [(500 + i, text(rng.randrange(1, 60))) for i in range(300)]
    docs += [(2000 + i, docs[-1][1]) for i in range(15)]  # ties
    items = [(f"i{i}", text(25)) for i in range(40)] + [("w", "w1 w1 W2 été"), ("none", "zzz"), ("empty", ""), ("null", None)]
    rows = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame([(i, t, 2) for i, t in items + items[:3]], "item_id string, text string, rank int")
    for options in ({}, {"top": 3, "block_bytes": 1500}):
        got = sorted(map(tuple, search(rows, asked, **options).collect()))
        assert got == expected(docs, items, options.get("top", 10))
    assert search(rows.limit(0), asked).count() == 0 and search(rows, asked.limit(0)).count() == 0
