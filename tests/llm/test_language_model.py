"""The language model: exact base scores, proper probabilities and held-out gain."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from meterlytics.llm.language_model import _summary, _vocabulary, count_words, learn, score_texts
from meterlytics.llm.recurrent import Vocabulary, new_network, score, train


def test_scores(spark, odd_texts):
    rng = random.Random(4)
    langs = [[f"{p}{i}" for i in range(150)] for p in "abcd"]  # made-up languages
    docs = list(odd_texts) + [(1000 + k, " ".join(rng.choice(langs[k % 4]) for _ in range(rng.randrange(30, 200)))) for k in range(400)]
    learned = lambda i: i % 5 != 0
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, t in docs}
    counts = Counter(w for i, ws in tokens.items() if learned(i) for w in ws)
    total = sum(counts.values())
    rows = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, code long")
    got = {r["doc_id"]: r for r in score_texts(rows, F.col("doc_id") % 5 != 0, frequent=256, most=300).collect()}
    assert len(got) == len(docs)
    for i, ws in tokens.items():
        want = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(ws), sum(w in counts for w in ws), total)
        assert math.isclose(got[i]["base_score"], want, rel_tol=1e-9, abs_tol=1e-9) and got[i]["score"] < 0
    test = [got[i] for i in tokens if i >= 1000 and not learned(i)]
    assert sum(r["score"] for r in test) > 0.93 * sum(r["base_score"] for r in test)


def test_probabilities_sum_to_one_and_learning_helps():
    vocabulary = Vocabulary(np.array([0, 0, 0, 1, 1, 2]), np.array([0, 3, 5]), np.array([3, 5, 6]))
    net = new_network(vocabulary, np.array([5.0, 4, 3, 2, 2, 1]), 8)
    texts = [np.array([3, 0, k]) for k in range(6)]
    prefix = score(net, vocabulary, np.array([3, 0]), np.array([0, 2]))[0]
    whole = score(net, vocabulary, np.concatenate(texts), np.arange(7) * 3)
    assert math.isclose(np.exp(whole - prefix).sum(), 1, rel_tol=1e-4)
    words = np.tile([0, 3, 1, 4, 2, 5], 3000)
    bounds = np.arange(0, len(words) + 1, 600)
    learned = net
    for _ in range(3):
        learned = train(learned, vocabulary, words, bounds)
    assert score(learned, vocabulary, words, bounds).sum() > 0.1 * score(net, vocabulary, words, bounds).sum()


def test_every_document_reaches_the_weights(spark):
    docs = spark.createDataFrame([(i if i % 9 else None, f"own{i} " * 6) for i in range(80)], "_id long, text string")
    counts = _summary(count_words(docs), 256, 1000)
    vocabulary, weights = _vocabulary(counts, 8)
    before = new_network(vocabulary, weights, 8).inputs
    # As many words as in a large corpus, of which these documents are a part.
    after = learn(docs, counts._replace(tokens=100_000_000), 8, 8, 3, 4)[0].inputs
    assert (before[1:81] != after[1:81]).any(axis=1).all()  # number 0, the end of a text, is never read


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(empty, F.lit(True)).count() == 0
    alone = score_texts(spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string"), F.lit(False)).collect()
    assert sorted(r["n_tokens"] for r in alone) == [1, 3] and all(r["n_known"] == 0 for r in alone)
