"""Token ids of whole texts from a lower-casing BPE vocabulary that drops white space.

Such a vocabulary encodes every word between white space by itself, whatever stands around it. So
each distinct word is encoded once and its ids are copied to wherever the word occurs.
"""

from __future__ import annotations

import json
import os

import numpy as np
import regex

from meterlytics.llm.tokens import Ids
from meterlytics.llm.words import Texts, words_of

#: How the vocabulary splits lower-case words before merging bytes.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Latin words, whose lower case and composed form don't depend on the library. Others are left to ``tokenizers``.
PLAIN = regex.compile("(?:(?!<\\|)[!-~\xa1-\u024f])+")
END = b"\0"


def _latin_encoding(path: str):
    """The vocabulary's merges in ``tiktoken``, which is faster, and its ids by rank. A part ends in a NUL."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    # The file writes each byte as a visible character.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    char_of = {b: c for c, b in byte_of.items()}
    names = [char_of[b] for b in range(256)] + [f"{char_of[b]}</w>" for b in range(1, 256)] + ["".join(m) for m in model["merges"]]
    ranks = {}
    for rank, name in enumerate(names):
        ends = rank > 255 and name.endswith("</w>")
        ranks.setdefault(bytes(byte_of[c] for c in (name[:-4] if ends else name)) + END * ends, rank)
    encoding = tiktoken.Encoding("latin", pat_str=r"[^\x00\n]+\x00|\n", mergeable_ranks=ranks, special_tokens={})
    return encoding, np.array([model["vocab"][name] for name in names], np.uint32)


def copied(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``ids[start:start + size]`` one after another."""
    ends = np.cumsum(sizes)
    return ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


class WordEncoder:
    """Encodes texts slice by slice; remembers the ids of up to ``most`` different words."""

    def __init__(self, folder: str, most: int = 1_000_000):
        from tokenizers import Tokenizer

        path = os.path.join(folder, "word_bpe_49k.json")
        self.model, self.most = Tokenizer.from_file(path), most
        self.latin, self.id_of = _latin_encoding(path)
        self._forget()

    def _forget(self) -> None:
        self.codes, self.starts, self.sizes, self.pool = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and how many each has."""
        plain = [PLAIN.fullmatch(w) is not None for w in words]
        text = "\n".join([w for w, p in zip(words, plain, strict=True) if p] + [""])
        ranks = np.array(self.latin.encode_ordinary(PARTS.sub("\\g<0>\0", text.lower())), np.int64)
        feed = np.flatnonzero(ranks == 10)
        others = [x.ids for x in self.model.encode_batch([w for w, p in zip(words, plain, strict=True) if not p], add_special_tokens=False)]
        sizes, is_plain = np.zeros(len(words), np.int64), np.array(plain, bool)
        sizes[is_plain] = np.diff(feed, prepend=-1) - 1
        sizes[~is_plain] = [len(x) for x in others]
        ids = np.empty(sizes.sum(), np.uint32)
        latin = np.repeat(is_plain, sizes)
        ids[latin] = self.id_of[ranks[ranks != 10]]
        ids[~latin] = [i for x in others for i in x]
        return ids, sizes

    def __call__(self, texts: Texts) -> Ids:
        words = words_of(texts)
        codes, first, kind = np.unique(words.codes, return_index=True, return_inverse=True)
        if len(self.codes) > self.most:
            self._forget()
        new = ~np.isin(codes, self.codes, assume_unique=True)
        raw, at = memoryview(texts.data), first[new]
        ids, sizes = self._encode([str(raw[a:b], "utf-8") for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)])
        to = np.searchsorted(self.codes, codes[new])
        self.starts = np.insert(self.starts, to, len(self.pool) + np.cumsum(sizes) - sizes)
        self.sizes, self.codes = np.insert(self.sizes, to, sizes), np.insert(self.codes, to, codes[new])
        self.pool = np.concatenate([self.pool, ids])
        place = np.searchsorted(self.codes, codes)[kind]
        bounds = np.append(0, np.cumsum(self.sizes[place]))[words.bounds]
        return Ids(copied(self.pool, self.starts[place], self.sizes[place]), bounds)
