"""Words of whole texts as flat NumPy arrays: where each one lies and a 64-bit fingerprint.

The operators here read texts as Arrow batches inside Spark tasks. Cutting a slice of texts
into words all at once keeps the cost per word small, and slices of a few megabytes keep
memory bounded however many texts a batch holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_S = np.uint64(31)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_LONG = 4096

#: Bytes that are not white space: space, tab, line feed, vertical tab, form feed, carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Digits, lower-case a to z, and every byte of a character outside ASCII.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Lower-cases A to Z and leaves all other bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


class Texts(NamedTuple):
    """UTF-8 bytes of some texts; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word j is ``data[starts[j]:ends[j]]``; the words of text i are ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The bytes of a string column; NULL counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column.cast(pa.string()) if pa.types.is_null(column.type) else column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if not len(at):
        at = np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return Texts(raw, at - at[0])


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Runs of rows with at most ``limit`` bytes of text; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = texts_of(batch.column(column)).offsets
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1)
            part = batch.slice(at, min(to, batch.num_rows) - at)
            yield part, texts_of(part.column(column))
            at = to


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` scrambled so that every bit depends on all others; one to one."""
    x = (x ^ (x >> _S)) * _K1
    x = (x ^ (x >> np.uint64(29))) * _K2
    return x ^ (x >> np.uint64(32))


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Fingerprint of a sequence from those of its two parts, in order."""
    x = (a * _K2) ^ (b + _K1)
    return (x ^ (x >> _S)) * _K1


def fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each ``data[start:end]``, equal for equal bytes in any batch."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    left = ends - starts
    out = mixed(left.astype(np.uint64) + _K1)
    huge = np.flatnonzero(left > _LONG)
    live, at = None, starts
    if len(huge):
        live = np.flatnonzero(left <= _LONG)
        at, left = starts[live], left[live]
    while len(left):
        block = eight[at] & _KEEP[np.minimum(left, 8)]
        if live is None:
            out = joined(out, block)
            live = np.flatnonzero(left > 8)
            at, left = at[live] + 8, left[live] - 8
        else:
            out[live] = joined(out[live], block)
            more = left > 8
            live, at, left = live[more], at[more] + 8, left[more] - 8
    for i in huge:
        out[i] = int.from_bytes(hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
    return mixed(out)


def words_of(texts: Texts, inside: np.ndarray = NOT_SPACE) -> Words:
    """The maximal runs of bytes that ``inside`` marks, within each text."""
    data, offsets = texts
    n = len(data)
    is_in = inside[data]
    first = is_in.copy()
    first[1:] &= ~is_in[:-1]
    edges = offsets[(offsets > 0) & (offsets < n)]
    first[edges] = is_in[edges]
    last = is_in.copy()
    last[:-1] &= ~is_in[1:]
    last[edges - 1] = is_in[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(starts, ends, fingerprints(data, starts, ends), np.searchsorted(starts, offsets))


def windows(codes: np.ndarray, k: int) -> np.ndarray:
    """Fingerprint of ``codes[i:i + k]`` for every i at which k codes are left."""
    n = len(codes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    done, taken, block, size = None, 0, codes, 1
    while True:
        if k & size:
            done = block if done is None else joined(done[: len(block) - taken], block[taken:])
            taken += size
        if taken == k:
            return done[:n]
        block = joined(block[:-size], block[size:])
        size *= 2


def text_index(bounds: np.ndarray) -> np.ndarray:
    """For each word, the number of its text."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def room(bounds: np.ndarray) -> np.ndarray:
    """For each word, how many words its text has from there on."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1] if len(bounds) else 0)


def covered(starts: np.ndarray, lengths: np.ndarray | int, n: int) -> np.ndarray:
    """Which of n places lie in a span ``start .. start + length``."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.minimum(starts + lengths, n), -1)
    return np.cumsum(edge[:-1]) > 0


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the flagged places lie in each ``offsets[i]:offsets[i + 1]``."""
    at = np.flatnonzero(flags)
    return np.diff(np.searchsorted(at, offsets))
