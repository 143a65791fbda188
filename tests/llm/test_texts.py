"""Line chunks, text statistics and licences against plain versions; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from meterlytics.llm.adaptive_rules import group_limits, judge
from meterlytics.llm.license_rules import find_licenses
from meterlytics.llm.line_dedup import chunk_borders, full_lines, remove_repeated_chunks
from meterlytics.llm.words import fingerprints, texts_of


def test_statistics_match_plain_counts(spark, odd_texts):
    docs = spark.createDataFrame([(i, t, None if i % 3 else "en", "s" if i % 2 else None, i) for i, t in odd_texts], "doc_id long, text string, lang string, source string, kept int")
    got = {r["doc_id"]: r for r in judge(docs).collect()}
    assert len(got) == len(odd_texts)
    for doc_id, text in odd_texts:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        r = got[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want, doc_id
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r["base_failed"] and r["kept"])


def test_limits_follow_the_source(spark):
    rng = random.Random(1)
    plain = [(i, " ".join(f"v{rng.random():.6f}" for _ in range(80)), "en", "plain") for i in range(300)]
    marked = [(1000 + i, " ".join(f"#{rng.random():.3f}" for _ in range(80)), "en", "marked") for i in range(300)]
    odd = [(5000, marked[0][1], "en", "plain"), (5001, plain[0][1], "en", "marked")]
    got = {r["doc_id"]: r["kept"] for r in judge(spark.createDataFrame(plain + marked + odd, "doc_id long, text string, lang string, source string")).collect()}
    assert not got[5000] and sum(got.values()) == 601


def test_limits_do_not_jump_as_a_source_grows(spark):
    def limit(n: int) -> float:
        rows = [("en", "plain", 80, 400, 0, 0, 0)] * 1000 + [("en", "marked", 80, 400, 200, 0, 0)] * n
        stats = spark.createDataFrame(rows, "lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
        return group_limits(stats).filter("source = 'marked'").first()["max_symbols_per_char"]

    few, half, nearly, enough = map(limit, (2, 100, 199, 200))
    assert few < 0.06 and few < half < nearly < enough and enough - nearly < 0.01


def test_line_chunks_keep_one_copy(spark):
    rng = random.Random(3)
    line = lambda: " ".join(rng.choice("abcdefgh") * rng.randrange(1, 6) for _ in range(6))
    passage = "\n".join(line() for _ in range(20))
    texts = [(1, None), (2, ""), (3, "\n\n"), (4, line() + "\n" + passage + "\n" + line()), (5, line() + "\n" + line() + "\n" + passage), (6, passage), (7, passage), (7, passage), (None, passage), (8, "é\n" + passage.replace("\n", "\r\n")), (9, line())]
    texts += [(100 + i, "\n".join(line() for _ in range(5))) for i in range(50)]
    rows = [(i, t, "x") for i, t in texts]
    out = remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string, code string"))
    assert out.columns == ["doc_id", "text", "code", "removed_bytes", "removed_chunks"]
    got = out.collect()
    by, before = {r["doc_id"]: r for r in got}, dict(texts)
    assert len(got) == len(rows) and by[1]["text"] is None and by[None]["text"] == passage
    assert all(by[i]["text"] == before[i] for i in (2, 3, 4, 8, 9, *range(100, 150)))
    # Near its ends the passage may share a chunk with the lines around it.
    for i in (5, 6, 7):
        left = by[i]["text"].split("\n")
        assert by[i]["removed_chunks"] >= 2 and len(left) < 14
        assert by[i]["removed_bytes"] == len(before[i].encode()) - len(by[i]["text"].encode())
    assert remove_repeated_chunks(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_chunks_do_not_shift_with_the_lines_around_them():
    rng = random.Random(8)
    lines = [str(rng.random()) for _ in range(400)]

    def chunks(*texts: str) -> list[set[bytes]]:
        data = texts_of(pa.array(texts))
        own, starts, ends = full_lines(data)
        at = [i for i, b in enumerate(chunk_borders(own, fingerprints(data.data, starts, ends))) if b]
        found: list[set[bytes]] = [set() for _ in texts]
        for a, b in zip(at, at[1:]):
            if own[a] == own[b]:
                found[own[a]].add(data.data[starts[a] : ends[b]].tobytes())
        return found

    plain, longer, single = chunks("\n".join(lines), "\n".join(["new", *lines[:200], "more", "lines", *lines[200:]]), "one line")
    assert 60 < len(plain) < 140 and len(plain - longer) <= 2 and not single


def test_short_shared_passages_go(spark):
    rng = random.Random(6)
    line = lambda: " ".join(str(rng.randrange(10**6)) for _ in range(4))
    docs: list[tuple[int, str]] = []
    for i in range(120):  # runs of two to five lines of earlier texts between new lines, and full copies
        own = [line() for _ in range(6)]
        if i % 3 == 1:
            earlier = rng.choice(docs)[1].split("\n")
            at = rng.randrange(len(earlier) - 1)
            own[3:3] = earlier[at : at + rng.randrange(2, 6)]
        docs.append((i, docs[i - 2][1] if i % 10 == 9 else "\n".join(own)))
    docs += [(200, "same\n" * 5), (201, "\n\n" + docs[0][1].replace("\n", "\n\n")), (202, docs[5][1] + "\n\n"), (203, docs[0][1].split("\n")[0] + "\n\nnew")]
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    for least in (1, 10, 30):
        seen, want = set(), {}
        for i, text in docs:
            lines = [x for x in re.findall(r"[^\n]*\n|[^\n]+$", text)]
            full = [k for k, x in enumerate(lines) if x.strip()]
            runs: list[list[int]] = []
            for a, b in zip(full, full[1:]):
                key = "".join(lines[a : b + 1]).removesuffix("\n")
                if key in seen:
                    if runs and runs[-1][1] == a:
                        runs[-1][1] = b
                    else:
                        runs.append([a, b])
                seen.add(key)
            gone = {k for a, b in runs if len("".join(lines[a : b + 1]).split()) >= least for k in range(a, b + 1)}
            left = "".join(x for k, x in enumerate(lines) if k not in gone)
            want[i] = left if left.strip() or not gone else ""
        got = {r["doc_id"]: r["text"] for r in remove_repeated_chunks(rows, least).collect()}
        assert got == want
        if least == 1:
            assert all(got[i] == "" for i in range(9, 120, 10)) and got[200] == "same\n" and got[203] == docs[-1][1]


def test_source_code_keeps_its_braces(spark):
    # Made-up functions that end alike.
    code = ["int one(int a) {\n  if (a) {\n    return a + 1;\n  }\n}\n", "int two(int b) {\n  while (b) {\n    b = b / 2;\n  }\n}\n"]
    got = remove_repeated_chunks(spark.createDataFrame(list(enumerate(code)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == code


def test_licences(spark):
    header = """/* Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance
 * with the License. */"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
    texts = [None, "", "no terms here", header, "a | b\nReleased under the MIT License.\nmore", "All rights reserved", "ALL RIGHTS RESERVED! Licensed under CC BY-NC 4.0.", "A licence to all rights reserved seats", bsd]
    got = {r["doc_id"]: r["licenses"] for r in find_licenses(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")).collect()}
    assert got == {0: [], 1: [], 2: [], 3: ["Apache-2.0"], 4: ["MIT"], 5: ["All rights reserved"], 6: ["All rights reserved", "CC-BY-NC-4.0"], 7: [], 8: ["BSD-2-Clause"]}


def test_official_notices(spark):
    gnu = """{0} is free software{1} you can redistribute it and/or modify
    it under the terms of the GNU {2} License as published by
    the Free Software Foundation{3} either version {4} of the License, or
    (at your option) any later version.

    {0} is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU {2} License for more details."""
    notices = {
        gnu.format("This program", ":", "General Public", ",", "3"): "GPL-3.0-or-later",
        gnu.format("This program", ";", "General Public", ";", "2"): "GPL-2.0-or-later",
        gnu.format("This library", ";", "Lesser General Public", ";", "2.1"): "LGPL-2.1-or-later",
        gnu.format("This library", ";", "Library General Public", ";", "2"): "LGPL-2.0-or-later",
        gnu.format("Some Tool", ":", "Lesser General Public", ",", "3"): "LGPL-3.0-or-later",
        gnu.format("This program", ":", "Affero General Public", ",", "3"): "AGPL-3.0-or-later",
        """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License version 2 as
 * published by the Free Software Foundation.""": "GPL-2.0-only",
        """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""": "MPL-2.0",
        """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""": "ISC",
        "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License. To view a copy of this license, visit": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC-4.0",
        "// SPDX-License-Identifier: GPL-3.0-only\nint x;": "GPL-3.0-only",
        "# SPDX-License-Identifier: MIT\nimport os": "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.""": "MIT",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.""": "BSD-3-Clause",
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    got = {r["doc_id"]: r["licenses"] for r in find_licenses(docs).collect()}
    assert got == {i: [name] for i, name in enumerate(notices.values())}


def test_wrapped_sentence(spark):
    docs = spark.createDataFrame([(1, "All rights\nreserved."), (2, "# All rights\n# reserved.")], "doc_id long, text string")
    assert [r["licenses"] for r in find_licenses(docs).collect()] == [["All rights reserved"]] * 2


def test_named_organisations_and_tags(spark):
    terms = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
* Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
* Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
    endorse = "may be used to endorse or promote products derived from this software without specific prior written permission."
    texts = {
        f"{terms}* Neither the name of Example Inc. nor the names of its\n  contributors {endorse}": ["BSD-3-Clause"],
        f"{terms}* Neither the name of the University of Nowhere nor the names of its contributors {endorse}": ["BSD-3-Clause"],
        f"{terms}* Neither the name of the copyright holder nor the names of its contributors {endorse}": ["BSD-3-Clause"],
        terms: ["BSD-2-Clause"],
        "// SPDX-License-Identifier: GPL-2.0\nint x;": ["GPL-2.0-only"],
        "/* SPDX-License-Identifier: GPL-2.0+ */": ["GPL-2.0-or-later"],
        "# SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
        "SPDX-License-Identifier: CC0-1.0": ["CC0-1.0"],
        "SPDX-License-Identifier: MIT OR apache-2.0\n": ["Apache-2.0", "MIT"],
        "SPDX-License-Identifier: (LGPL-2.1 AND (MIT OR GPL-2.0-or-later WITH Classpath-exception-2.0))": ["GPL-2.0-or-later", "LGPL-2.1-only", "MIT"],
        "SPDX-License-Identifier: NONE": [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["licenses"] for r in find_licenses(docs).orderBy("doc_id").collect()] == list(texts.values())
