"""Repeated passages against a plain scan of all windows; all texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from meterlytics.llm import substring_dedup
from meterlytics.llm.substring_dedup import Automaton, remove_repeated_passages


def plain(docs, k):
    seen, out = set(), {}
    for i, t in sorted(docs):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        gone = set()
        for s in range(len(w) - k + 1):
            key = tuple(w[s : s + k])
            if key in seen:
                gone.update(range(s, s + k))
            seen.add(key)
        out[i] = (len(w), len(gone), " ".join(x for s, x in enumerate(w) if s not in gone))
    return out


def test_automaton_knows_every_run():
    rng = random.Random(1)
    for _ in range(200):
        automaton, texts = Automaton(), [[rng.randrange(3) for _ in range(rng.randrange(12))] for _ in range(4)]
        known: set[tuple] = set()
        runs = lambda t, i: [k for k in range(i + 2) if k == 0 or tuple(t[i + 1 - k : i + 1]) in known]
        for t in texts[:3]:
            seen = automaton.add(t)
            for i in range(len(t)):
                assert seen[i] == max(runs(t, i))
                known |= {tuple(t[a : i + 1]) for a in range(i + 1)}
        assert automaton.match(texts[3]) == [max(runs(texts[3], i)) for i in range(len(texts[3]))]


@pytest.mark.parametrize("readers", [200_000, 100])
def test_plain_scan(spark, odd_texts, monkeypatch, readers):
    monkeypatch.setattr(substring_dedup, "READERS", readers)
    rng = random.Random(9)
    docs, passage = list(odd_texts), [str(rng.randrange(10**6)) for _ in range(60)]
    for k in range(60):  # one passage in many documents, changed in places that later ones may share
        own = list(passage)
        own[rng.randrange(60)] = f"c{k % 7}"
        docs.append((1000 + k, " ".join([f"x{k}"] * (k % 3) + own[rng.randrange(20) :] + [f"y{rng.random()}" for _ in range(10)])))
    docs += [(2000, "tick tock " * 3000), (2001, "tick tock " * 40), (2002, " ".join(odd_texts[11][1].split()[100:900]))]
    rows = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, at string")
    want = plain(docs, 20)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in remove_repeated_passages(rows).collect()}
    assert got == want
    assert remove_repeated_passages(rows.limit(0)).count() == 0


def test_repeated_rows_are_one_document(spark):
    rng = random.Random(2)
    text = lambda: " ".join(str(rng.randrange(10**6)) for _ in range(60))
    shared, alone, other = text(), text(), text()
    rows = [(1, shared)] * 2 + [(2, alone)] * 3 + [(3, "x " + shared)] * 2 + [(3, other)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["kept"]) for r in got) == sorted((i, "x" if i == 3 and t != other else t) for i, t in rows)
