"""All stages from documents to packed sequences, on texts made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_what_is_good_and_new(spark, tmp_path):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("aeioustrn") for _ in range(rng.randrange(2, 9)))
    plain = lambda n=80: " ".join(word() for _ in range(n)) + "."
    item = plain(30)
    good = [(i, plain()) for i in range(1, 301)]
    bad = [(i, "#### " + plain().upper().replace("A", "|")) for i in range(301, 501)]
    passage = plain(40) + "\n" + plain(40)
    special = [(600, good[0][1]), (601, good[1][1] + " " + word()), (602, plain() + " " + item), (603, None), (604, ""), (605, f"{passage}\n{plain()}"), (606, f"{plain()}\n{passage}"), (607, plain()), (607, plain())]
    docs = [(i, t, "en", "web", len(t or "")) for i, t in good + bad + special]
    tables = {
        "documents": spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, int(i <= 300), 0) for i in range(1, 501)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("b", item), ("none", None)], "item_id string, text string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r["doc_id"] for r in found}
    assert len(kept & set(range(1, 301))) >= 295 and len(kept & set(range(301, 501))) <= 4
    # The copy, the near copy and the benchmark text are gone; the shared passage stays in one place.
    assert not kept & {600, 601, 602} and {605, 606, 607} <= kept
    size = {i: sum(r["length"] for r in found if r["doc_id"] == i) for i in (605, 606)}
    assert size[606] < 0.6 * size[605]
    fill: dict[int, int] = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert fill.get(r["sequence_id"], 0) == r["offset"]
        fill[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(fill.values()) <= 1024
