"""Toxic passages by maximum-scoring segments.

Every token carries a log-odds score of toxic against clean text, estimated
under Dirichlet priors: a word's evidence is added to that of its shorter
prefixes, so rare and unseen inflections inherit from their stem.  A single
scan over a text finds all maximal-scoring segments (Ruzzo and Tompa, 1999).
Under clean text the best segment of ``n`` tokens follows an extreme-value law
with ``P(no segment above s) = exp(-K n exp(-lambda s))``; its two constants
are fitted on clean documents and turn segment scores into evidence that can
be compared across text lengths.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecarbon.sources.files import written_table

TOKEN = re.compile(r"[^\W\d_]+")
#: Prefix lengths from which a word inherits, shortest first.
STEMS = (3, 4, 5, 6)
#: Strength of the Dirichlet prior, in documents.
PRIOR = 4.0
#: Subtracted from every token, so that clean text scores below zero on average.
DRIFT = 1.0
#: Words whose score a Python worker remembers; only speed depends on it.
REMEMBERED_WORDS = 200_000


def keys_of(word: str) -> Iterator[str]:
    """The prefixes and the word itself, from general to specific."""
    for n in STEMS:
        if n < len(word):
            yield word[:n] + "*"
    yield word


@dataclass(frozen=True)
class ToxicityModel:
    """Counts of toxic and clean documents per key, and the calibration.

    ``decay`` and ``scale`` are lambda and K of the extreme-value law;
    ``weights`` turn a document's evidence into a log-odds.
    """

    counts: dict[str, tuple[int, int]]
    toxic: int
    clean: int
    decay: float = 1.0
    scale: float = 1.0
    weights: tuple[float, ...] = (0.0, 1.0, 0.0)


class TokenScores(dict):
    """Log-odds score of each word."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.counts = model.counts
        self.base = (model.toxic + 1) / (model.toxic + model.clean + 2)

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        share = self.base
        for key in keys_of(word):
            toxic, clean = self.counts.get(key, (0, 0))
            share = (toxic + PRIOR * share) / (toxic + clean + PRIOR)
        odds = math.log(share / (1 - share)) - math.log(self.base / (1 - self.base))
        self[word] = score = odds - DRIFT
        return score


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(start, end, score)`` in linear time.

    Disjoint, contiguous, each with a positive score that neither a part nor
    an extension of it exceeds.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    out: list[list] = []  # start, end, total before, total after, nearest earlier segment with a smaller total before
    for i in np.flatnonzero(scores > 0).tolist():
        start, end, low, high = i, i + 1, total[i], total[i + 1]
        while True:
            j = len(out) - 1
            while j >= 0 and out[j][2] >= low:
                j = out[j][4]
            if j < 0 or out[j][3] >= high:
                out.append([start, end, low, high, j])
                break
            start, low = out[j][0], out[j][2]
            del out[j:]
    return [(s, e, float(b - a)) for s, e, a, b, _ in out]


def _evidence(texts: pa.Array, model: ToxicityModel, table: TokenScores) -> Iterator[tuple[str, int, list]]:
    for value in texts:
        text = value.as_py() or ""
        words = TOKEN.findall(text.lower())
        yield text, len(words), maximal_segments(np.fromiter(map(table.__getitem__, words), float, len(words)))


def _features(n: int, segments: list, model: ToxicityModel) -> tuple[float, float, float]:
    """Constant, evidence of the best segment, and evidence of all segments above chance."""
    if not n:
        return 1.0, 0.0, 0.0
    chance = math.log(model.scale * n)
    over = [model.decay * s - chance for *_, s in segments]
    return 1.0, min(30.0, max([0.0, *over])), math.log1p(sum(x for x in over if x > 0))


def _count_keys(sample: DataFrame) -> dict[int, ToxicityModel]:
    """Documents of each class that contain a key, for both halves of the sample."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for text, toxic, half in zip(*(c.to_pylist() for c in batch.columns)):
                words = {*TOKEN.findall((text or "").lower())}
                counts.update((key, toxic, half) for key in {k for w in words for k in keys_of(w)} | {""})
            keys = [*counts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int32()),
                 pa.array([k[2] for k in keys], pa.int32()), pa.array([*counts.values()], pa.int64())],
                ["key", "toxic", "half", "n"])

    one = lambda toxic, half: F.sum(F.when((F.col("toxic") == toxic) & (F.col("half") == half), F.col("n")).otherwise(0))
    rows = (
        sample.mapInArrow(count, "key string, toxic int, half int, n long").groupBy("key")
        .agg(*(one(t, h).alias(f"n{t}{h}") for t in (1, 0) for h in (0, 1)), F.sum("n").alias("n"))
        .filter((F.col("n") >= 3) | (F.col("key") == "")).drop("n").collect()
    )
    parts = {0: {}, 1: {}, 2: {}}
    for key, t0, t1, c0, c1 in rows:
        for half, pair in ((0, (t0, c0)), (1, (t1, c1)), (2, (t0 + t1, c0 + c1))):
            if pair != (0, 0):
                parts[half][key] = pair
    return {h: ToxicityModel(c, *c.pop("", (0, 0))) for h, c in parts.items()}


def _fit_law(lengths: np.ndarray, best: np.ndarray) -> tuple[float, float]:
    """Lambda and K by maximum likelihood over clean texts with a segment."""
    if len(best) < 10 or best.std() < 1e-9:
        return 1.0, 1.0
    low, high = 1e-3, 20.0
    for _ in range(60):
        decay = (low + high) / 2
        w = lengths * np.exp(-decay * (best - best.min()))
        slope = 1 / decay - best.mean() + (w * best).sum() / w.sum()
        low, high = (decay, high) if slope > 0 else (low, decay)
    return decay, len(best) / float((lengths * np.exp(-decay * best)).sum())


def _fit_weights(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression with a weak ridge, by Newton's method."""
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-6] + [1e-2] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge + 1e-9 * np.eye(len(w)), x.T @ (y - p) - ridge @ w)
        w = w + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return tuple(w.tolist())


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_documents: int = 20_000) -> ToxicityModel:
    """Learn token scores and the calibration from labelled documents.

    At most ``max_documents`` labelled rows are used, chosen by a hash of the
    id; the model's size is bounded by them.  Only texts and labels enter the
    model.  Equal texts count once, as toxic if any of their labels says so.  Each half of the sample is scored with
    the counts of the other half to fit the calibration.  Rows with a NULL id
    or label are left out; without labels of both classes every document gets
    the share of toxic labels as its score.
    """
    chosen = (
        labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("_id"), "_id").limit(max_documents)
    )
    sample = written_table(
        documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "_id").groupBy("text").agg(F.max("toxic").alias("toxic"))
        .select("text", "toxic", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half")), "toxicity-sample")
    halves = _count_keys(sample)
    whole = halves.pop(2)
    if not whole.toxic or not whole.clean:
        base = (whole.toxic + 1) / (whole.toxic + whole.clean + 2)
        return replace(whole, counts={}, weights=(math.log(base / (1 - base)), 0.0, 0.0))
    shared = documents.sparkSession.sparkContext.broadcast({h: halves[1 - h] for h in halves})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {h: TokenScores(m) for h, m in shared.value.items()}
        for batch in batches:
            rows = [(n, [s for *_, s in segments]) for text, half in zip(batch[0], batch[2].to_pylist())
                    for _, n, segments in _evidence(pa.array([text.as_py()], pa.string()), shared.value[half], tables[half])]
            yield pa.RecordBatch.from_arrays(
                [batch[1], pa.array([n for n, _ in rows], pa.int64()),
                 pa.array([sorted(s, reverse=True) for _, s in rows], pa.list_(pa.float64()))], ["toxic", "n", "segments"])

    rows = sample.mapInArrow(score, "toxic int, n long, segments array<double>").collect()
    clean = [(n, s[0]) for toxic, n, s in rows if s and not toxic]
    decay, scale = _fit_law(*np.array(clean, float).reshape(-1, 2).T)
    model = replace(whole, decay=decay, scale=scale)
    x = np.array([_features(n, [(0, 0, v) for v in s], model) for _, n, s in rows])
    return replace(model, weights=_fit_weights(x, np.array([t for t, *_ in rows], float)))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_col: str = "text",
                   chance: float = 0.01) -> DataFrame:
    """Add ``toxicity`` (0 to 1, higher: more likely toxic) and ``toxic_passages``.

    ``toxic_passages`` are the segments that clean text of this length would
    hold with a probability below ``chance``, as word ranges with their score,
    in order.  Input columns of these names are replaced.  NULL, empty and
    wordless texts have no passage and get the score of a text without
    evidence.  Each text is scored whole and on its own.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = "struct<score:double,passages:array<struct<start:int,end:int,score:double>>>"

    @F.arrow_udf(kind)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted = shared.value
        table = TokenScores(fitted)
        passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        for texts in batches:
            scores, passages = [], []
            for _, n, segments in _evidence(texts, fitted, table):
                z = sum(a * b for a, b in zip(fitted.weights, _features(n, segments, fitted)))
                scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, z)))))
                least = (math.log(fitted.scale * n) - math.log(-math.log1p(-chance))) / fitted.decay if n else 0
                passages.append([{"start": a, "end": b, "score": s} for a, b, s in segments if s > least])
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(passages, pa.list_(passage))],
                                             ["score", "passages"])

    return (documents.withColumn("_toxicity", score(F.col(text_col)))
            .withColumns({"toxicity": F.col("_toxicity.score"), "toxic_passages": F.col("_toxicity.passages")})
            .drop("_toxicity"))
