"""Alignment of the tokens that two tokenizers cut the same text into.

Both tokenizers cut a text at rising byte offsets.  Merging the two lists of
token ends shows where both end together; there the text falls into groups of
tokens that cover the same bytes.  Binary searches on the diagonals of the merge
divide it into independent pieces of equal work, whatever the texts' lengths;
an end that the border of two pieces separates from its partner is stitched
back (merge path, Green et al., 2012).

Tokens that end together are linked.  Of two such tokens one is a suffix of the
other, so the number of different links is bounded by the vocabularies, not by
the documents: their counts fit into every task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecarbon.llm.bpe import PIECES, Encoder, Vocabulary
from tracecarbon.llm.words import slices, text_bytes
from tracecarbon.sources.files import written_table

#: Merge steps of one piece.
PIECE = 8192
ALIGNED = ("a_ids array<int>", "b_ids array<int>", "a_sizes array<int>", "b_sizes array<int>", "links array<bigint>", "groups_sha256 string")
#: Longer runs of white space overflow the stack of the fast tokenizer.
LONG_SPACE = regex.compile(r"\s{20000}")


class TokenBytes:
    """The byte strings of a vocabulary in one array."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        """Bytes of the given tokens, one after the other."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - ends + sizes, sizes)]


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level BPE vocabulary (A) and a sentence-piece model (B), as read from their files.

    A sees each text after one space; B puts that space there itself.  Strings
    of special tokens inside a text are plain text to both.
    """

    vocabulary: Vocabulary
    model: bytes

    @staticmethod
    def load(byte_bpe: str, pieces: str) -> "TokenizerPair":
        with open(pieces, "rb") as file:
            return TokenizerPair(replace(Vocabulary.load(byte_bpe), special={}), file.read())

    def __getstate__(self) -> dict:
        return {"vocabulary": self.vocabulary, "model": self.model}  # the parts below are built where they are used

    @cached_property
    def a_bytes(self) -> TokenBytes:
        return TokenBytes(self.vocabulary.tokens)

    @cached_property
    def b_tokenizer(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def b_bytes(self) -> TokenBytes:
        pieces = [self.b_tokenizer.id_to_piece(i) for i in range(self.b_tokenizer.get_piece_size())]
        return TokenBytes([bytes([int(p[3:5], 16)]) if self.b_tokenizer.is_byte(i) else p.replace("▁", " ").encode()
                           for i, p in enumerate(pieces)])

    @cached_property
    def a_tokenizer(self):
        import tiktoken

        merges = sorted(self.vocabulary.merges.values())
        if any(x[1] >= y[1] for x, y in zip(merges, merges[1:])):
            raise ValueError("the ids of merged tokens must rise in the order of the merges")
        reached = {i for _, i in merges}
        ranks = {t: i for i, t in enumerate(self.vocabulary.tokens) if len(t) == 1 or i in reached}
        return tiktoken.Encoding("bytes", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})

    def encode_a(self, text: str) -> np.ndarray:
        if LONG_SPACE.search(text):
            return np.frombuffer(Encoder.of(self.vocabulary).encode(text), "<i4")
        return np.array(self.a_tokenizer.encode_ordinary(text), np.int32)

    def encode_b(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int32) for ids in self.b_tokenizer.encode(texts, num_threads=1)]


def split_merge(a: np.ndarray, b: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How many items of ``a`` are among the first ``steps`` items of the merged lists.

    Equal items of ``a`` come before those of ``b``.  Each split is the point
    where the merge path crosses one diagonal, found by bisection on it.
    """
    low, high = np.maximum(0, steps - len(b)), np.minimum(steps, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        taken = np.zeros(len(steps), bool)
        taken[open_] = a[middle[open_]] <= b[steps[open_] - middle[open_] - 1]
        low, high = np.where(open_ & taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    return low


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Places in two strictly rising lists that hold equal values."""
    steps = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    i = split_merge(a, b, steps)
    j = steps - i
    left, right = [], []
    for i0, i1, j0, j1 in zip(i[:-1].tolist(), i[1:].tolist(), j[:-1].tolist(), j[1:].tolist()):
        own, other = a[i0:i1], b[j0:j1]
        if len(own) and len(other):
            at = np.minimum(np.searchsorted(other, own), len(other) - 1)
            same = np.flatnonzero(other[at] == own)
            left.append(i0 + same)
            right.append(j0 + at[same])
        if 0 < i1 and j1 < len(b) and a[i1 - 1] == b[j1]:  # the partner is the first item of the next piece
            left.append(np.array([i1 - 1]))
            right.append(np.array([j1]))
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(values.astype(np.int32)))


def align_texts(texts: pa.Array, pair: TokenizerPair) -> dict[str, pa.Array]:
    """The columns of :func:`align_tokens` for some texts."""
    plain = [t or "" for t in texts.to_pylist()]
    data, offsets = text_bytes(texts)
    tokens = [pair.encode_a(" " + t) if t else np.zeros(0, np.int32) for t in plain], pair.encode_b(plain)
    for i, t in enumerate(plain):
        if not t:
            tokens[1][i] = tokens[0][i]
            continue
        want = b" " + data[offsets[i]: offsets[i + 1]].tobytes()
        if any(side.join(ids[i]).tobytes() != want for side, ids in ((pair.a_bytes, tokens[0]), (pair.b_bytes, tokens[1]))):
            tokens[0][i] = tokens[1][i] = np.zeros(0, np.int32)
    counts = [np.array([len(t) for t in side], np.int64) for side in tokens]
    a, b = (np.concatenate(side) for side in tokens)
    # The texts follow each other, so that one merge serves them all.
    ends = [np.cumsum(table.sizes[ids]) for table, ids in ((pair.a_bytes, a), (pair.b_bytes, b))]
    at, other = common_ends(*ends)
    order = np.argsort(at, kind="stable")
    at, other = at[order], other[order]
    edges = np.searchsorted(at, np.append(0, np.cumsum(counts[0])))
    groups = np.diff(edges)
    a_sizes, b_sizes = np.diff(at, prepend=-1), np.diff(other, prepend=-1)
    a_edges, b_edges = (np.append(0, np.cumsum(c)) for c in counts)
    digests = [hashlib.sha256(write_groups(a[a_edges[i]: a_edges[i + 1]], b[b_edges[i]: b_edges[i + 1]], a_sizes[first:last], b_sizes[first:last])
                              ).hexdigest() if last > first else "" for i, (first, last) in enumerate(zip(edges[:-1], edges[1:]))]
    links = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(a[at].astype(np.int64) << 32 | b[other]))
    return {"a_ids": _lists(a, counts[0]), "b_ids": _lists(b, counts[1]), "a_sizes": _lists(a_sizes, groups),
            "b_sizes": _lists(b_sizes, groups), "links": links, "groups_sha256": pa.array(digests, pa.string())}


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            own, times = np.unique(batch.column(0).slice(at, 1024).flatten().to_numpy(), return_counts=True)
            codes, place = np.unique(np.append(codes, own), return_inverse=True)
            counts = np.bincount(place, np.append(counts, times), len(codes)).astype(np.int64)
    if len(codes):
        yield pa.record_batch({"link": codes, "count": counts})


def align_tokens(documents: DataFrame, pair: TokenizerPair, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every text under both tokenizers, and the groups in which they cover the same bytes.

    Returns ``id_col``, the token ids ``a_ids`` and ``b_ids``, and ``a_sizes``
    and ``b_sizes``, which say how many tokens of either each group has.
    ``links`` holds the last tokens of every group, the A id above the lower 32
    bits and the B id in them; ``groups_sha256`` is the hash of the groups as
    :func:`write_groups` writes them, '' without tokens.  NULL and empty texts
    have no tokens; neither have texts that a tokenizer changes, such as by
    normalising characters.  Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(pair)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch["text"], 1 << 20):
                yield pa.record_batch({"id": batch["id"].slice(at, len(texts)), **align_texts(texts, shared.value)})
                at += len(texts)

    kind = documents.schema[id_col].dataType.simpleString()
    return (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(align, ", ".join([f"id {kind}", *ALIGNED])).withColumnRenamed("id", id_col))


def score_links(aligned: DataFrame) -> DataFrame:
    """Add how common the ``links`` of each document are in all documents.

    The count of a link says how many groups of the corpus end in the same two
    tokens.  Adds ``n_links``, ``count_sum`` over the links, and ``n_best``, the
    links whose count no other A token exceeds for their B token.  Select the
    columns that are needed beside ``links`` first: they are written once.
    """
    aligned = written_table(aligned, "aligned-tokens")
    # At most one row per token and suffix: a few hundred thousand for common vocabularies.
    links = aligned.select("links").mapInArrow(_count_links, "link long, count long").groupBy("link").agg(
        F.sum("count").alias("count")).toArrow().sort_by("link")
    codes, counts = links["link"].to_numpy(), links["count"].to_numpy()
    other = codes & 0xFFFFFFFF
    highest = np.zeros(int(other.max()) + 1 if len(other) else 0, np.int64)
    np.maximum.at(highest, other, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((codes, counts, counts == highest[other]))

    @F.arrow_udf("struct<n_best:bigint,count_sum:bigint>")
    def score(links: pa.Array) -> pa.Array:
        known, count, best = shared.value
        out = [np.zeros((2, 0), np.int64)]
        for first in range(0, len(links), 1024):
            part = links.slice(first, 1024)
            at, edges = np.searchsorted(known, part.flatten().to_numpy()), np.append(0, np.cumsum(part.value_lengths().to_numpy()))
            out.append(np.stack([np.diff(np.append(0, np.cumsum(v[at], dtype=np.int64))[edges]) for v in (best, count)]))
        return pa.StructArray.from_arrays([pa.array(row) for row in np.concatenate(out, axis=1)], ["n_best", "count_sum"])

    return aligned.withColumn("_score", score("links")).select(*aligned.columns, F.size("links").cast("long").alias("n_links"), "_score.*")


def write_groups(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> bytes:
    """Groups as ``a1,a2|b1;a3|b2,b3``: decimal ids of A and B, each followed by its separator."""
    digits = len(str(max(a.max(initial=0), b.max(initial=0))))
    ids = np.empty(len(a) + len(b), np.int64)
    marks = np.full(len(ids), ord(","), np.uint8)
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    ids[np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)] = a
    ids[np.arange(len(b)) + np.repeat(a_ends, b_sizes)] = b
    marks[a_ends + b_ends - b_sizes - 1] = ord("|")
    marks[a_ends + b_ends - 1] = ord(";")
    powers = 10 ** np.arange(digits - 1, -1, -1)
    written = np.column_stack([(ids[:, None] // powers % 10 + ord("0")).astype(np.uint8), marks])
    shown = np.column_stack([ids[:, None] >= powers, np.ones(len(ids), bool)])
    shown[:, digits - 1] = True
    return written[shown].tobytes()[:-1]
