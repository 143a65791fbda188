"""Token ids of whole texts from a byte-level BPE vocabulary.

Such a vocabulary never joins a visible character with white space after it, so a text can be
cut there and each distinct cutting encoded once. Natural text repeats its words, which makes
this several times faster than encoding the texts one by one, with the same ids.
"""

from __future__ import annotations

import base64
import os
from typing import NamedTuple

import numpy as np

from meterlytics.llm.words import NOT_SPACE, Texts, fingerprints

#: How the vocabulary splits texts before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = b"<|endoftext|>"
_PRINTED = np.zeros(256, dtype=bool)
_PRINTED[0x21:0x7F] = True
#: First bytes of characters among which are white space ones outside ASCII.
_MAY_BE_SPACE = np.zeros(256, dtype=bool)
_MAY_BE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


class Ids(NamedTuple):
    """The ids of text i are ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray


def _encoding(folder: str):
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _whole(folder: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def _gather(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.cumsum(sizes)
    return ids[np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes) + np.repeat(starts, sizes)]


class Encoder:
    """Encodes texts slice by slice; remembers the ids of up to ``most`` cuttings."""

    def __init__(self, folder: str, most: int = 400_000):
        self.folder, self.most, self.encoding = folder, most, _encoding(folder)
        self.codes, self.places, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _encode_cuttings(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, plain: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the place and number of each cutting's. Plain ones are encoded in one go,
        each followed by a line feed, whose id marks their ends."""
        encoding = self.encoding
        (feed,) = encoding.encode_ordinary("\n")
        size = end[plain] - start[plain] + 1
        text = _gather(np.append(data, np.uint8(10)), start[plain], size)
        text[np.cumsum(size) - 1] = 10
        ids = np.array(encoding.encode_ordinary(text.tobytes().decode()), dtype=np.uint32)
        stops = np.flatnonzero(ids == feed)
        others = [encoding.encode_ordinary(data[a:b].tobytes().decode()) for a, b in zip(start[~plain].tolist(), end[~plain].tolist(), strict=True)]
        places, sizes = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        places[plain] = np.append(0, stops + 1)[:-1]
        sizes[plain] = stops - places[plain]
        sizes[~plain] = [len(x) for x in others]
        places[~plain] = len(ids) + np.cumsum(sizes[~plain]) - sizes[~plain]
        return np.concatenate([ids, np.array([x for y in others for x in y], dtype=np.uint32)]), places, sizes

    def __call__(self, texts: Texts) -> Ids:
        """Ids of each text; the special token's own text in a document counts as that token."""
        data, offsets = texts
        if not len(data):
            return Ids(np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64))
        space = ~NOT_SPACE[data]
        # A letter of the Latin-1 range ends in a byte after 0xC3. After other characters
        # outside ASCII, which may be white space, the text isn't cut.
        seen = _PRINTED[data]
        seen[1:] |= data[:-1] == 0xC3
        cut = np.zeros(len(data), bool)
        cut[1:] = space[1:] & seen[:-1]
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        codes = fingerprints(data, starts, ends)
        order = np.argsort(codes)
        codes = codes[order]
        change = np.append(True, codes[1:] != codes[:-1])
        kind = np.empty(len(codes), np.int64)
        kind[order] = np.cumsum(change) - 1
        codes, first = codes[change], order[change]

        at = np.minimum(np.searchsorted(self.codes, codes), max(len(self.codes) - 1, 0))
        new = self.codes[at] != codes if len(self.codes) else np.ones(len(codes), bool)
        start, end = starts[first[new]], ends[first[new]]
        odd = np.flatnonzero(space | _MAY_BE_SPACE[data])
        inner = np.searchsorted(odd, end) - np.searchsorted(odd, start)
        ids, new_places, new_sizes = self._encode_cuttings(data, start, end, (inner == 0) | ((inner == 1) & (data[start] == 0x20)))
        pool = np.concatenate([self.pool, ids])
        places, sizes = np.empty(len(codes), np.int64), np.empty(len(codes), np.int64)
        places[new], sizes[new] = len(self.pool) + new_places, new_sizes
        places[~new], sizes[~new] = self.places[at[~new]], self.sizes[at[~new]]
        if len(self.codes) + len(start) <= self.most:
            to = np.searchsorted(self.codes, codes[new])
            self.codes, self.places, self.sizes = (np.insert(a, to, b[new]) for a, b in ((self.codes, codes), (self.places, places), (self.sizes, sizes)))
            self.pool = pool

        ids = _gather(pool, places[kind], sizes[kind])
        bounds = np.concatenate([[0], np.cumsum(sizes[kind])])[np.searchsorted(starts, offsets)]
        special = self._special(data, offsets)
        if special:
            parts = [special.get(i, ids[bounds[i] : bounds[i + 1]]) for i in range(len(offsets) - 1)]
            ids, bounds = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        return Ids(ids, bounds)

    def _special(self, data: np.ndarray, offsets: np.ndarray) -> dict[int, np.ndarray]:
        """Ids of the texts that hold the special token's text."""
        raw, found, whole = data.tobytes(), {}, None
        at = raw.find(SPECIAL)
        while at >= 0:
            i = int(np.searchsorted(offsets, at, side="right")) - 1
            if i not in found and at + len(SPECIAL) <= offsets[i + 1]:
                whole = whole or _whole(self.folder)
                found[i] = np.array(whole.encode(raw[offsets[i] : offsets[i + 1]].decode(), add_special_tokens=False).ids, np.uint32)
            at = raw.find(SPECIAL, at + 1)
        return found
