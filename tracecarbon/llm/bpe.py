"""Byte-pair encoding and decoding with a given vocabulary.

Texts are cut into pieces by the vocabulary's split pattern.  Inside a piece,
symbols form a doubly linked list, and a priority queue holds the merge rank of
every neighbouring pair: the lowest rank (leftmost on ties) is merged first,
entries whose symbols have changed since are skipped.  Decoding concatenates
the vocabulary's byte strings.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Split pattern of byte-level BPE vocabularies.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces that a Python worker remembers; only speed depends on it.
REMEMBERED_PIECES = 200_000


def byte_symbols() -> dict[str, int]:
    """The printable character by which a byte-level vocabulary writes each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@dataclass(frozen=True)
class Vocabulary:
    """Byte string of each token id, merge ranks, and tokens that stand for themselves."""

    tokens: list[bytes]
    merges: dict[tuple[int, int], tuple[int, int]]
    special: dict[str, int] = field(default_factory=dict)

    @staticmethod
    def load(path: str) -> "Vocabulary":
        """Read a local byte-level BPE file in the JSON format of the ``tokenizers`` library."""
        with open(path, encoding="utf-8") as file:
            return Vocabulary.parse(file.read())

    @staticmethod
    def parse(content: str) -> "Vocabulary":
        spec = json.loads(content)
        letters, ids = byte_symbols(), spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        tokens = [b""] * (1 + max([*ids.values(), *special.values()]))
        for text, i in ids.items():
            tokens[i] = bytes(letters[c] for c in text) if all(c in letters for c in text) else text.encode()
        for text, i in special.items():
            tokens[i] = text.encode()
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        return Vocabulary(tokens, merges, special)


class Encoder(dict):
    """Maps a piece of text to its token ids, packed as little-endian 32-bit integers."""

    recent: tuple[Vocabulary, "Encoder"] | None = None

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.ranks = {a << 32 | b: rank for (a, b), (rank, _) in vocabulary.merges.items()}
        self.merged = dict(vocabulary.merges.values())
        self.special = vocabulary.special
        self.byte_ids = {t[0]: i for i, t in reversed([*enumerate(vocabulary.tokens)]) if len(t) == 1}
        self.find = regex.compile(PIECES).findall
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
                                   ) if self.special else None

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "Encoder":
        """The encoder that this process last used, if it has the same vocabulary."""
        if cls.recent is None or cls.recent[0] is not vocabulary:
            cls.recent = (vocabulary, cls(vocabulary))
        return cls.recent[1]

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        symbols = [self.byte_ids[b] for b in piece]
        n, ranks = len(symbols), self.ranks
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        # An entry holds the rank and, in its lower 32 bits, the place of the left symbol.
        queue = [ranks[pair] << 32 | i for i in range(n - 1) if (pair := symbols[i] << 32 | symbols[i + 1]) in ranks]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            j = after[i]
            if j >= n or ranks.get(symbols[i] << 32 | symbols[j]) != rank:
                continue  # a symbol of this pair has been merged since
            merged = self.merged[rank]
            symbols[i], symbols[j] = merged, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (pair := merged << 32 | symbols[k]) in ranks:
                    heapq.heappush(queue, ranks[pair] << 32 | i)
            if (h := before[i]) >= 0 and (pair := symbols[h] << 32 | merged) in ranks:
                heapq.heappush(queue, ranks[pair] << 32 | h)
        return [s for s in symbols if s >= 0]

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        packed = self[piece] = np.array(self.merge(piece.encode()), "<u4").tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        """Packed token ids of a whole text; special tokens in it keep their own id."""
        if self.marks is None or not any(mark in text for mark in self.special):
            return b"".join(map(self.__getitem__, self.find(text)))
        return b"".join(
            np.uint32(self.special[part]).tobytes() if odd else b"".join(map(self.__getitem__, self.find(part)))
            for k, part in enumerate(self.marks.split(text)) for odd in (k % 2,))


def encode_text(documents: DataFrame, vocabulary: Vocabulary, text_col: str = "text",
                ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as ``ids_col`` (array of int).

    NULL and empty texts give an empty array.  An input column named
    ``ids_col`` is replaced.  The vocabulary is broadcast; its size does not
    depend on the documents.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder.of(shared.value)
        for texts in batches:
            packed = [encoder.encode(t.as_py() or "") for t in texts]
            offsets = np.zeros(len(packed) + 1, np.int32)
            np.cumsum([len(p) // 4 for p in packed], out=offsets[1:])
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), "<i4")))

    return documents.withColumn(ids_col, encode(F.col(text_col)))


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids",
               text_col: str = "decoded_text") -> DataFrame:
    """Add the text that the token ids in ``ids_col`` stand for.

    A NULL or empty array gives an empty text; ids outside the vocabulary
    raise an error; bytes that form no character become U+FFFD.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = shared.value
        for ids in batches:
            yield pa.array([b"".join(map(tokens.__getitem__, row.values.to_numpy(zero_copy_only=False).tolist()))
                            .decode("utf-8", "replace") if row.is_valid else "" for row in ids], pa.string())

    return encoded.withColumn(text_col, decode(F.col(ids_col)))


def ids_digest(ids: Column | str) -> Column:
    """SHA-256 (hexadecimal) of an array of token ids as little-endian unsigned 32-bit integers."""
    @F.arrow_udf("string")
    def digest(arrays: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(row.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes()
                                        if row.is_valid else b"").hexdigest() for row in arrays], pa.string())

    return digest(ids)
