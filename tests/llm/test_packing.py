"""Packing by a grouping genetic algorithm: ids, pieces and sequences; all texts are made up."""

from __future__ import annotations

import os
import random
import zlib
from itertools import count

import numpy as np
from tokenizers import Tokenizer

from meterlytics.llm.packing import evolve, pack, packed_documents, token_pieces


def fewest(lengths: list[int], capacity: int) -> int:
    """The least number of sequences, by trying every way."""

    def fits(left: list[int], rooms: tuple[int, ...]) -> bool:
        if not left:
            return True
        return any(fits(left[1:], (*rooms[:k], room - left[0], *rooms[k + 1 :])) for k, room in enumerate(rooms) if room >= left[0] and room not in rooms[:k])

    return next(n for n in count(0) if fits(sorted(lengths, reverse=True), (capacity,) * n))


def test_small_packings_are_the_best_possible():
    rng = np.random.default_rng(5)
    for _ in range(40):
        lengths = rng.integers(3, 40, 9).tolist()
        bins = evolve(lengths, [], 50, rng)
        assert sorted(i for b in bins for i in b) == list(range(9))
        assert all(sum(lengths[i] for i in b) <= 50 for b in bins) and len(bins) == fewest(lengths, 50)


def test_pieces_hold_every_id(spark, tmp_path, odd_texts):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(3)
    texts = odd_texts + [(1000 + i, "".join(rng.choice(["é", " ", "  ", "\n", "a", "'s", "12", "中", " ", "<|endoftext|>", "!"]) for _ in range(rng.randrange(50)))) for i in range(500)]
    want = {i: [*model.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts}
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    found: dict[int, list] = {}
    for r in token_pieces(rows, 64).collect():
        found.setdefault(r["doc_id"], []).append(r)
    for i, ids in want.items():
        own = sorted(found[i], key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(-(-len(ids) // 64))) and all(r["length"] == 64 for r in own[1:])
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
        assert np.frombuffer(b"".join(r["tokens"] for r in own), "<u4").tolist() == ids
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    fill: dict[int, int] = {}
    for r in sorted(packed_documents(spark, str(tmp_path)).collect(), key=lambda r: (r["sequence_id"], r["offset"])):
        assert fill.get(r["sequence_id"], 0) == r["offset"]
        fill[r["sequence_id"]] = r["offset"] + r["length"]
        assert r["ids_crc32"] == zlib.crc32(np.array(want[r["doc_id"]][r["start"] : r["start"] + r["length"]], "<u4").tobytes())
    assert max(fill.values()) <= 1024 and len(fill) <= 1.02 * sum(map(len, want.values())) / 1024 + 1
    assert pack(token_pieces(rows.limit(0))).count() == 0


def test_sequences_of_many_blocks_have_numbers_of_their_own(spark):
    pieces = spark.range(600).selectExpr("id as doc_id", "1 + id * 37 % 99 as length")
    placed = pack(pieces, capacity=100, block=4, islands=1, epochs=1).collect()
    assert len(placed) == 600
    fill: dict[int, int] = {}
    for r in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert fill.get(r["sequence_id"], 0) == r["offset"]
        fill[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(fill.values()) <= 100 and len({i >> 24 for i in fill}) > 128
