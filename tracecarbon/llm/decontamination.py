"""Benchmark decontamination by winnowing.

Documents and benchmark items are compared by windows of ``window``
consecutive words.  Of the short k-grams inside a window only the one with the
smallest hash is kept as the window's fingerprint, so documents keep about a
quarter of their k-grams.  Two equal windows have equal fingerprints: looking
up the kept fingerprints among those of the benchmark finds every shared span
of at least ``window`` words.  Each hit is then extended to the full windows
around it, which are compared as a whole.

Benchmark texts go to the executors in blocks of bounded size; documents are
passed once per block and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecarbon.llm.words import hash_words, ngram_hashes, ngrams_at, slices, text_bytes

RESULT_TYPE = ("struct<n_words:bigint,n_hit:bigint,item_ids:array<string>,"
               "spans:array<struct<start:int,end:int>>,runs:array<int>>")


@dataclass(frozen=True)
class WindowIndex:
    """All windows of one length over a block of benchmark items.

    ``keys`` are the sorted window hashes; ``items[first[i]:first[i + 1]]``
    are the items that contain window ``i``.  ``prints`` holds the sorted
    fingerprints, ``sieve`` one bit per leading 20 hash bits of them.
    """

    length: int
    gram: int
    keys: np.ndarray
    first: np.ndarray
    items: np.ndarray
    prints: np.ndarray
    sieve: np.ndarray


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value among ``width`` consecutive ones, for every start."""
    out, span = values, 1
    while span < width:
        step = min(span, width - span)
        out = np.minimum(out[:-step], out[step:]) if len(out) > step else out[:0]
        span += step
    return out


def _fingerprints(hashes: np.ndarray, length: int, gram: int) -> np.ndarray:
    return window_minimum(ngram_hashes(hashes, gram), length - gram + 1)


def _found(sorted_keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return at, sorted_keys[at] == wanted


def build_indexes(texts: list[str | None], window: int) -> list[WindowIndex]:
    """Window indexes of a block of item texts, one per window length in use.

    An item with fewer than ``window`` words is one window of its own length;
    an item without words has none.
    """
    words = hash_words(*text_bytes(pa.array(texts, pa.string())))
    counts = np.diff(words.first)
    out = []
    for length in sorted({min(int(c), window) for c in counts if c}):
        gram = (length + 1) // 2
        if length < window:
            gram = length
        keys, owners, prints = [], [], []
        for i in np.flatnonzero(np.minimum(counts, window) == length):
            h = words.hashes[words.first[i]: words.first[i + 1]]
            windows = np.unique(ngram_hashes(h, length))
            keys.append(windows)
            owners.append(np.full(len(windows), i))
            prints.append(_fingerprints(h, length, gram))
        key, owner = np.concatenate(keys), np.concatenate(owners)
        order = np.lexsort((owner, key))
        unique, first = np.unique(key[order], return_index=True)
        marks = np.unique(np.concatenate(prints))
        sieve = np.zeros(1 << 20, bool)
        sieve[marks >> np.uint64(44)] = True
        out.append(WindowIndex(length, gram, unique, np.append(first, len(key)), owner[order], marks, sieve))
    return out


def matching_windows(hashes: np.ndarray, stops: np.ndarray, index: WindowIndex) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows that occur in the index, and their place in ``index.keys``.

    ``stops`` gives for every word the end of its text, in words.
    """
    prints = _fingerprints(hashes, index.length, index.gram)
    if not len(prints):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Neighbouring windows mostly share their fingerprint: look each run up once.
    change = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
    kept = prints[change]
    hit = np.flatnonzero(index.sieve[kept >> np.uint64(44)])
    hit = hit[_found(index.prints, kept[hit])[1]]
    ends = np.append(change, len(prints))
    lengths = ends[hit + 1] - ends[hit]
    starts = np.repeat(ends[hit] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    starts = starts[starts + index.length <= stops[starts]]
    if not len(starts):
        return starts, starts
    at, same = _found(index.keys, ngrams_at(hashes, starts, index.length))
    return starts[same], at[same]


def _merge(marks: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(marks):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _scan(texts: pa.Array, before: list, indexes: list[WindowIndex], names: list[str | None]) -> list[dict]:
    data, offsets = text_bytes(texts)
    words = hash_words(data, offsets)
    counts = np.diff(words.first)
    stops = np.repeat(words.first[1:], counts)
    marks: dict[int, list] = {}
    items: dict[int, set] = {}
    for index in indexes:
        starts, keys = matching_windows(words.hashes, stops, index)
        texts_of = np.searchsorted(words.first, starts, side="right") - 1
        for d, s, k in zip(texts_of.tolist(), starts.tolist(), keys.tolist()):
            base = int(words.first[d])
            marks.setdefault(d, []).append((s - base, s - base + index.length))
            items.setdefault(d, set()).update(index.items[index.first[k]: index.first[k + 1]].tolist())
    out = []
    for d, count in enumerate(counts.tolist()):
        earlier = before[d] or {}
        old = earlier.get("runs") or []
        runs = _merge([*zip(old[::2], old[1::2]), *marks.get(d, ())])
        found = {names[i] for i in items.get(d, ()) if names[i] is not None} | {*(earlier.get("item_ids") or ())}
        spans, base = [], int(words.first[d])
        if runs:
            text = data[offsets[d]: offsets[d + 1]].tobytes()
            at = chars = 0
            for a, b in runs:
                edges = []
                for edge in (words.starts[base + a] - offsets[d], words.ends[base + b - 1] - offsets[d]):
                    chars += len(text[at:edge].decode())
                    at = int(edge)
                    edges.append(chars)
                spans.append({"start": edges[0], "end": edges[1]})
        out.append({"n_words": count, "n_hit": sum(b - a for a, b in runs), "item_ids": sorted(found),
                    "spans": spans, "runs": [x for r in runs for x in r]})
    return out


def _scanner(shared: Broadcast):
    """Column function that adds the hits in one block of items to those found before."""

    @F.arrow_udf(RESULT_TYPE)
    def scan(text: pa.Array, before: pa.Array) -> pa.Array:
        indexes, names = shared.value
        rows, at = [], 0
        for part in slices(text):
            rows += _scan(part, before.slice(at, len(part)).to_pylist(), indexes, names)
            at += len(part)
        return pa.array(rows, before.type)

    return scan


def _item_blocks(benchmark: DataFrame, id_col: str, text_col: str, max_chars: int) -> Iterator[tuple[list, list]]:
    names, texts, size = [], [], 0
    for name, text in benchmark.select(F.col(id_col).cast("string"), F.col(text_col)).toLocalIterator():
        if texts and size + len(text or "") > max_chars:
            yield names, texts
            names, texts, size = [], [], 0
        names.append(name)
        texts.append(text)
        size += len(text or "")
    yield names, texts


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    min_share: float = 0.05,
    max_block_chars: int = 8_000_000,
) -> DataFrame:
    """Add to every document what it shares with the benchmark.

    New columns: ``n_words``; ``n_hit``, the words inside a window that some
    item contains too; ``item_ids``, those items' ids as sorted strings;
    ``contaminated_spans``, the shared passages as character ranges; and
    ``contaminated``, true when hits make up at least ``min_share`` of the
    words.  Input columns of these names are replaced.

    NULL, empty and wordless texts have no words and no hits.  Items without
    words match nothing; an item without an id counts as a hit but is not
    listed; repeated items count once per id.  An empty benchmark leaves all
    documents clean.  Benchmark texts travel in blocks of at most
    ``max_block_chars`` characters (or one item), one pass over the documents
    for each block.
    """
    spark = documents.sparkSession
    state = F.lit(None).cast(RESULT_TYPE)
    out = documents
    for names, texts in _item_blocks(benchmark, item_id_col, item_text_col, max_block_chars):
        shared = spark.sparkContext.broadcast((build_indexes(texts, window), names))
        out = out.withColumn("_shared", _scanner(shared)(F.col(text_col), state))
        state = F.col("_shared")
    hits, words = F.col("_shared.n_hit"), F.col("_shared.n_words")
    return out.withColumns({
        "n_words": words,
        "n_hit": hits,
        "item_ids": F.col("_shared.item_ids"),
        "contaminated_spans": F.col("_shared.spans"),
        "contaminated": (hits > 0) & (hits >= words * F.lit(min_share)),
    }).drop("_shared")
