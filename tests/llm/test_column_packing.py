"""Column-generation packing: exact round trips, whole documents and ids equal to the library's; all texts are made up."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterlytics.llm.column_packing import Knapsack, column_packed_documents, exact_filling, linear_program, pack_tokens, padded, place, token_ids


def check_places(lengths, capacity, found):
    """Every id lies in one piece, and every sequence is gapless and without padding."""
    of, start, length, sequence, offset = found
    seen = np.zeros(int(lengths.sum()), int)
    first = np.cumsum(lengths) - lengths
    for o, s, n in zip(of, start, length, strict=True):
        assert 0 <= s and s + n <= lengths[o]
        seen[first[o] + s : first[o] + s + n] += 1
    assert (seen == 1).all()
    ends: dict[int, int] = {}
    for s, o, n in sorted(zip(sequence.tolist(), offset.tolist(), length.tolist(), strict=True)):
        assert ends.get(s, 0) == o
        ends[s] = o + n
    assert all(n == capacity or n & (n - 1) == 0 for n in ends.values()) and max(ends.values(), default=0) <= capacity
    return len(of) - len(lengths)


def test_places():
    rng = np.random.default_rng(3)
    for capacity, lengths in [(64, rng.integers(1, 65, 3000)), (64, np.array([], int)), (64, np.full(77, 40)), (256, np.ones(1000, int)), (256, rng.geometric(0.02, 4000).clip(1, 256)), (8, np.array([5, 3, 5, 3, 8, 1]))]:
        check_places(lengths, capacity, place(lengths, capacity))
    # Enough short documents: hardly any document is cut.
    lengths = rng.geometric(0.02, 4000).clip(1, 256)
    assert check_places(lengths, 256, place(lengths, 256)) <= 20


def test_program_finds_the_least_padding():
    # 30 and 34, 20 and 44 fill 64 only together; 16 and 32 are powers of two.
    sizes, counts = np.array([16, 20, 30, 32, 34, 44]), np.array([10, 7, 12, 5, 12, 7])
    columns, amount = linear_program(sizes, counts, 64)
    assert np.allclose(columns @ amount, counts) and (amount >= 0).all()
    fills = (sizes @ columns).astype(int)
    assert (padded(fills, 64) - fills) @ amount < 1e-6


def test_knapsack_and_exact_filling_against_trying_all():
    rng = np.random.default_rng(4)
    for _ in range(30):
        sizes, values = np.sort(rng.choice(np.arange(1, 20), 4, replace=False)), rng.random(4)
        sack = Knapsack(sizes, values, 40)
        best = np.full(41, -np.inf)
        best[0] = 0
        for c in range(1, 41):
            best[c] = max((best[c - s] + v for s, v in zip(sizes, values, strict=True) if s <= c), default=-np.inf)
            if best[c] > -np.inf:
                assert np.isclose(sack.pattern(c) @ values, best[c]) and sack.pattern(c) @ sizes == c
        assert np.allclose(sack.best, best)
        free = np.zeros(41, int)
        free[sizes] = rng.integers(0, 4, 4)
        sums = {0}
        for s in sizes:
            sums = {x + k * s for x in sums for k in range(free[s] + 1)}
        for room in range(41):
            found = exact_filling(free, room)
            assert (found is not None) == (room in sums)
            if found is not None:
                assert sum(s * n for s, n in found.items()) == room and all(n <= free[s] for s, n in found.items())


@pytest.fixture(scope="module")
def model():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_ids_equal_the_library(spark, odd_texts, model):
    rng = random.Random(2)
    letters = list("abcXYZ019'.,!é́ÅßİΣσς한中 \u0085\n\t\0😀") + ["<|endoftext|>", "'ll", "'S", " "]
    texts = odd_texts + [(1000 + i, "".join(rng.choice(letters) for _ in range(rng.randrange(60)))) for i in range(2000)]
    rows = token_ids(spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, tokens string"))
    assert rows.columns == ["doc_id", "tokens"]
    want = {i: [*model.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts}
    assert {r["doc_id"]: np.frombuffer(r["tokens"], "<u4").tolist() for r in rows.collect()} == want


def test_documents_come_back_whole(spark, odd_texts, model):
    # Repeated rows, a NULL doc_id, a column whose name the operator adds, and several blocks.
    texts = odd_texts + odd_texts[:5] + [(None, "no id")]
    rows = spark.createDataFrame([(i, t, "kept", 7) for i, t in texts], "doc_id long, text string, _row string, offset int")
    pieces = pack_tokens(token_ids(rows), 256, block=20)
    assert pieces.columns == ["doc_id", "_row", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
    found = pieces.collect()
    fill: dict[int, int] = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["_row"] == "kept" and fill.get(r["sequence_id"], 0) == r["offset"] and len(r["tokens"]) == 4 * r["length"]
        fill[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(n <= 256 and n & (n - 1) == 0 for n in fill.values())
    assert sum(r["length"] for r in found) == sum(len(model.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in texts)
    by_doc: dict[int, list] = {}
    for r in found:
        by_doc.setdefault(r["doc_id"], []).append(r)
    for i, t in odd_texts[5:]:
        whole = b"".join(r["tokens"] for r in sorted(by_doc[i], key=lambda r: r["start"]))
        assert np.frombuffer(whole, "<u4").tolist() == [*model.encode(t or "", add_special_tokens=False).ids, 1]
        assert {r["doc_tokens"] for r in by_doc[i]} == {len(whole) // 4}
    assert pack_tokens(token_ids(rows.limit(0))).count() == 0


def test_checksums(spark, tmp_path, odd_texts, model):
    spark.createDataFrame(odd_texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    texts = dict(odd_texts)
    for r in column_packed_documents(spark, str(tmp_path)).collect():
        ids = np.array([*model.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 1], "<u4")
        assert r["doc_tokens"] == len(ids) and r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
