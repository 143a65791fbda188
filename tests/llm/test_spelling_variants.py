"""Spelling variants against comparing every two words; all words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from meterlytics.llm.spelling_variants import near_words, spelling_variants, word_runs


def edits(word: str, alphabet: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in alphabet} | {a + c + b for a, b in cuts for c in alphabet}
    return found - {word}


def expected(counts: Counter) -> dict:
    alphabet = "".join(sorted({c for w in counts for c in w}))
    near = {w: edits(w, alphabet) & counts.keys() for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = {}
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, n, len(near[w]), counts[form[w]] if form[w] else None)
    return rows


def test_against_all_edits(spark):
    rng = random.Random(6)
    words = Counter()
    for letters, sizes in (("ab", (5, 6, 7, 8)), ("abcdefghijkléü\U0001f600", (5, 6, 9, 12))):
        for _ in range(400):
            word = "".join(rng.choice(letters) for _ in range(rng.choice(sizes)))
            words[word] += rng.choice([1, 2, 3, 5, 9, 40, 200])
            words[rng.choice(sorted(edits(word, "abé")))] += rng.choice([3, 4, 30])
    words["x" * 3000] += 3
    words["x" * 3001] += 9
    rows = spark.createDataFrame([(w,) for w, n in words.items() for _ in range(n)] + [(None,)] * 5, "word string")
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling_variants(rows).collect()}
    want = expected(Counter({w: n for w, n in words.items() if len(w) >= 5 and n >= 3}))
    assert got == want
    assert any(root not in (w, form) for w, (form, root, *_) in got.items())
    # Groups that are split into blocks find the same words.
    vocabulary = spark.createDataFrame([(w, v[2]) for w, v in want.items()], "word string, n long")
    blocks = {r["word"]: r["n_near"] for r in near_words(vocabulary, most=16).collect()}
    assert blocks == {w: v[3] for w, v in want.items() if v[3]}
    assert spelling_variants(rows.limit(0)).count() == 0


def test_word_runs(spark, odd_texts):
    texts = odd_texts + [(None, "An O'Neill ÉTÉ łódź x×y")]
    got = Counter((r["doc_id"], r["word"]) for r in word_runs(spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, word int")).collect())
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    assert got == Counter((i, w.translate(lower)) for i, t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
