"""Marginal probability of words under a unigram model over subword pieces.

Every way of cutting a word into vocabulary pieces is a path through a lattice
over its bytes.  A forward recursion in log space sums the probabilities of
all paths; a backward one gives the expected use of each piece.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from tracecarbon.llm.words import mix

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BATCH_CELLS = 1 << 19


def _hash(codes: np.ndarray, h: np.ndarray | np.uint64) -> np.ndarray:
    return h * _BASE + codes.astype(np.uint64) + np.uint64(1)


@dataclass(frozen=True)
class Pieces:
    """Byte strings of a vocabulary, sorted by hash, with one log probability each."""

    keys: np.ndarray
    sieve: np.ndarray
    longest: int
    log_prob: np.ndarray

    @staticmethod
    def build(pieces: Iterable[bytes], log_prob: Iterable[float]) -> "Pieces":
        """Vocabulary of distinct pieces; every single byte must be one of them."""
        pieces, scores = list(pieces), np.array(list(log_prob), float)
        hashes = np.zeros(len(pieces), np.uint64)
        for i, piece in enumerate(pieces):
            h = 0
            for b in piece:
                h = (h * int(_BASE) + b + 1) % (1 << 64)
            hashes[i] = h
        keys = mix(hashes)
        order = np.argsort(keys)
        sieve = np.zeros(1 << 20, bool)
        sieve[keys >> np.uint64(44)] = True
        return Pieces(keys[order], sieve, max(map(len, pieces)), scores[order])

    def with_counts(self, counts: np.ndarray, prior: float = 0.01) -> "Pieces":
        """The same vocabulary with probabilities in proportion to (expected) counts."""
        weights = counts + prior
        return Pieces(self.keys, self.sieve, self.longest, np.log(weights / weights.sum()))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each piece, or -1."""
        keys = mix(hashes)
        out = np.full(keys.shape, -1, np.int32)
        maybe = np.flatnonzero(self.sieve[keys >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
        out[maybe] = np.where(self.keys[at] == keys[maybe], at, -1)
        return out


def _batches(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length as rows of a byte matrix, with their positions."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    for same in np.split(order, cuts):
        size = int(lengths[same[0]]) if len(same) else 0
        step = max(1, _BATCH_CELLS // max(1, size * 16))
        for at in range(0, len(same), step):
            rows = same[at: at + step]
            yield rows, np.frombuffer(b"".join(words[i] for i in rows), np.uint8).reshape(len(rows), size)


def _edges(codes: np.ndarray, pieces: Pieces) -> list[np.ndarray]:
    """For each end position, the piece that starts 1, 2, ... bytes before it."""
    n, size = codes.shape
    ids = np.full((size + 1, n, min(size, pieces.longest)), -1, np.int32)
    h = np.zeros((size, n), np.uint64)
    for span in range(1, min(size, pieces.longest) + 1):
        h = _hash(codes.T[span - 1:], h[: size - span + 1])
        ids[span:, :, span - 1] = pieces.find(h.ravel()).reshape(h.shape)
    return list(ids)


def _log_sum(terms: np.ndarray) -> np.ndarray:
    top = terms.max(axis=-1)
    return top + np.log(np.exp(terms - top[..., None]).sum(axis=-1))


def log_likelihood(words: list[bytes], pieces: Pieces, weights: np.ndarray | None = None
                   ) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log probability of each word, summed over all its segmentations.

    With ``weights`` (occurrences of each word), also the expected number of
    uses of every piece.
    """
    out = np.zeros(len(words))
    uses = None if weights is None else np.zeros(len(pieces.log_prob))
    table = np.append(pieces.log_prob, -np.inf)  # index -1: no such piece
    for rows, codes in _batches(words):
        n, size = codes.shape
        if not size:
            continue
        ids = _edges(codes, pieces)
        forward = np.zeros((size + 1, n))
        for end in range(1, size + 1):
            span = min(end, pieces.longest)
            before = forward[end - span: end][::-1].T
            forward[end] = _log_sum(before + table[ids[end][:, :span]])
        out[rows] = forward[size]
        if uses is None:
            continue
        backward = np.full((size + 1, n), -np.inf)
        backward[size] = 0.0
        for end in range(size, 0, -1):
            span = min(end, pieces.longest)
            step = table[ids[end][:, :span]] + backward[end][:, None]
            share = np.exp(forward[end - span: end][::-1].T + step - forward[size][:, None]) * weights[rows][:, None]
            used = ids[end][:, :span] >= 0
            uses += np.bincount(ids[end][:, :span][used], share[used], len(uses))
            part = backward[end - span: end]
            part[:] = np.logaddexp(part, step.T[::-1])
    return out, uses
