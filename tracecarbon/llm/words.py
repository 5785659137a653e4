"""Word and n-gram hashes of whole texts, computed on Arrow buffers.

A word is a maximal run of ASCII letters, digits and non-ASCII characters;
ASCII letters count in lower case.  UTF-8 stores every non-ASCII character in
bytes of 0x80 and above, so words can be found on the bytes themselves, and a
polynomial hash of each word follows from one running sum over the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTE = np.arange(256)
IS_WORD = (
    ((_BYTE >= 0x30) & (_BYTE <= 0x39)) | ((_BYTE | 0x20) >= 0x61) & ((_BYTE | 0x20) <= 0x7A) | (_BYTE >= 0x80)
)
_LOWER = np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE + 32, _BYTE).astype(np.uint64) + np.uint64(1)

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes hashed at once: their intermediate values stay in the processor's cache.
_BLOCK = 1 << 16


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of the base and of its inverse, grown on demand."""

    up = _powers(_BASE, 1)
    down = _powers(_BASE_INVERSE, 1)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 1 << 16)
            cls.up, cls.down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        return cls.up[:n], cls.down[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """Words of several texts in order: hash, byte range, and the index of each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and its ``n + 1`` offsets; NULL is an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offs = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body[offs[0]: offs[-1]], offs - offs[0]


def _blocks(inside: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``_BLOCK`` bytes, cut where no word runs across."""
    at, n = 0, len(inside)
    while at < n:
        end = min(n, at + _BLOCK)
        while end < n and inside[end - 1] and inside[end]:
            gap = np.flatnonzero(~inside[end: end + _BLOCK])
            end = end + int(gap[0]) if len(gap) else min(n, end + _BLOCK)
        yield at, end
        at = end


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Hash every word of the texts that ``offsets`` cuts out of ``data``."""
    inside = IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[offsets < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    lasts = offsets[offsets > 0] - 1
    closes[lasts] = inside[lasts]
    ends = np.flatnonzero(closes) + 1
    hashes = np.empty(len(starts), np.uint64)
    for a, b in _blocks(inside):
        lo, hi = np.searchsorted(starts, (a, b))
        if lo == hi:
            continue
        up, down = _PowerTable.of(b - a)
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_LOWER[data[a:b]] * up, out=total[1:])
        s = starts[lo:hi] - a
        hashes[lo:hi] = (total[ends[lo:hi] - a] - total[s]) * down[s]
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, offsets))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on, regardless of text borders."""
    return ngrams_at(hashes, slice(0, max(0, len(hashes) - n + 1)), n)


def ngrams_at(hashes: np.ndarray, starts: np.ndarray | slice, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each of the given positions on."""
    out = np.uint64(0)
    for j in range(n):
        at = slice(starts.start + j, starts.stop + j) if isinstance(starts, slice) else starts + j
        out = hashes[at] + out * np.uint64(_BASE)
    return mix(out)


def slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Cut an array into runs of whole texts of about ``max_bytes`` each."""
    sizes = np.diff(text_bytes(texts)[1])
    at = size = 0
    for i, s in enumerate(sizes):
        if i > at and size + s > max_bytes:
            yield texts.slice(at, i - at)
            at, size = i, 0
        size += int(s)
    yield texts.slice(at)
