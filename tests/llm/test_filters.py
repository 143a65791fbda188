"""Quality scores on held-out rows and URL rules against trying every rule; all input is made up."""

from __future__ import annotations

import random
import re

import numpy as np

from meterlytics.llm.quality_model import Features, Machine, keep_good, score, train
from meterlytics.llm.url_rules import PAGE_RULES, SITE_RULES, apply_rules, split_urls


def test_scores_match_the_sum_over_pairs():
    rng = np.random.default_rng(1)
    m = Machine(0.3, rng.normal(size=20), rng.normal(size=(20, 4)))
    x = Features(np.array([1, 5, 7, 2, 19]), rng.normal(size=5), np.array([0, 3, 5]))
    for i, got in enumerate(m.scores(x)):
        at = range(x.bounds[i], x.bounds[i + 1])
        total = m.bias + sum(m.weights[x.slots[a]] * x.values[a] for a in at)
        total += sum(m.vectors[x.slots[a]] @ m.vectors[x.slots[b]] * x.values[a] * x.values[b] for a in at for b in at if a < b)
        assert np.isclose(got, 1 / (1 + np.exp(-total)))


def test_held_out_quality(spark, odd_texts):
    rng = random.Random(8)
    plain = lambda: " ".join("".join(rng.choice("aeioustrn") for _ in range(rng.randrange(2, 9))) for _ in range(80)) + "."
    docs = [(i, plain() if i % 3 else re.sub("[aei]", "#", plain()).upper(), i) for i in range(1000, 1900)]
    rows = spark.createDataFrame(docs + [(i, t, None) for i, t in odd_texts], "doc_id long, text string, score long")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _, _ in docs if i % 2] + [(None, 1), (1001, None)], "doc_id long, label int")
    machine = train(rows, labels, ["score"])
    got = {r["doc_id"]: r["score"] for r in score(rows, machine, ["score"]).collect()}
    assert len(got) == rows.count() and all(0 <= s <= 1 for s in got.values())
    test = [i for i, _, _ in docs if i % 2 == 0]
    assert np.mean([(got[i] >= 0.5) == (i % 3 > 0) for i in test]) > 0.98
    kept = keep_good(rows, machine, ["score"])
    assert kept.columns == rows.columns and {r["doc_id"] for r in kept.collect()} == {i for i, s in got.items() if s >= 0.5}
    blank = score(rows, train(rows, labels.limit(0), []), []).collect()
    assert all(abs(r["score"] - 0.5) < 0.1 for r in blank)


def test_urls(spark):
    urls = [None, "", "example.com/en/", "http://example.com/en/1", "https://WWW.Example.com/en/x?q=/fr/", "http://a.example.com/EN/", "http://notexample.com/en/", "ftp://x.net/es/", "http://net/fr/#a", "http://x.net/de/login", "http://x.org/casino-night", "http://com", "http://a.com?x=/en/", "http://y.net/fr", "a://b://example.com/en/"]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id long, url string, host int")
    rules = SITE_RULES + PAGE_RULES
    got = {r["page_id"]: r for r in apply_rules(split_urls(pages), rules).collect()}
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = host.lower()
        hits = sorted((r for r in rules if re.search(r.pattern, host + path)), key=lambda r: (-r.rank, r.name))
        want = (host, path, hits[0].name, hits[0].verdict) if hits else (host, path, None, "allow")
        assert tuple(got[i][c] for c in ("host", "path", "rule", "verdict")) == want
    assert [got[i]["rule"] for i in (3, 4, 7, 8, 9)] == ["example.com/en/", "www.example.com/en/", "net/es/", "net/fr/", "page:login"]
