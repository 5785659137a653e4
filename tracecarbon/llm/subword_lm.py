"""Document likelihood under a subword lattice.

The pieces of an existing vocabulary weight all segmentations of a word; their
sum is the word's probability of being spelled that way (see ``lattice``).
The vocabulary's scores only rank its pieces, so they serve as the starting
point and are refined by expectation maximisation over the training words.
Words seen in training keep most of their relative frequency; the mass taken
off them by absolute discounting goes to the lattice, which thereby covers
every word, seen or not.

Word counts stay in a table.  Only words so frequent that few of them can
exist are sent to every task; all others are looked up by a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracecarbon.llm.lattice import Pieces, log_likelihood
from tracecarbon.sources.files import written_table

#: Count taken off every seen word in favour of the lattice.
DISCOUNT = 0.75
#: Distinct words gathered by a task before it passes on their counts.
GATHERED_WORDS = 200_000
#: Words scored together.
SCORED_WORDS = 50_000


def load_pieces(path: str) -> Pieces:
    """Pieces of a local sentencepiece model, ranked by their score.

    Pieces are taken in lower case only, with the word mark as a space; every
    single byte is added, so that any word has a segmentation.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores = {}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            piece = model.id_to_piece(i).replace("▁", " ").encode()
            if piece == piece.lower():
                scores[piece] = model.get_score(i)
    return rank_pieces(scores)


def rank_pieces(scores: dict[bytes, float]) -> Pieces:
    """Pieces with probabilities that fall with their rank by Zipf's law."""
    ranked = sorted(scores, key=lambda p: (-scores[p], p))
    ranked += [bytes([b]) for b in range(256) if bytes([b]) not in scores]
    weights = 1.0 / (10.0 + np.arange(len(ranked)))
    return Pieces.build(ranked, np.log(weights / weights.sum()))


def words_of(text: str | None) -> list[bytes]:
    """Runs without ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def word_counts(documents: DataFrame, text_col: str, train: Column) -> DataFrame:
    """``word, seen, total``: occurrences in training texts and in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        rest: Counter = Counter()

        def flush() -> pa.RecordBatch:
            words = [*seen, *rest]
            numbers = np.array([*seen.values(), *rest.values()], np.int64)
            trained = np.where(np.arange(len(words)) < len(seen), numbers, 0)
            seen.clear(), rest.clear()
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(trained), pa.array(numbers)],
                                              ["word", "seen", "total"])

        for batch in batches:
            for text, trains in zip(batch[0], batch[1].to_pylist()):
                (seen if trains else rest).update(words_of(text.as_py()))
                if len(seen) + len(rest) > GATHERED_WORDS:
                    yield flush()
        yield flush()

    return (documents.select(F.col(text_col), F.coalesce(train, F.lit(False)))
            .mapInArrow(count, "word binary, seen long, total long")
            .groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("total").alias("total")))


def _gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= rows:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def fit_pieces(words: DataFrame, pieces: Pieces, rounds: int = 2) -> Pieces:
    """Refine piece probabilities over distinct training words, each counted once.

    Only the expected uses of the vocabulary's pieces reach the driver.
    """
    spark = words.sparkSession
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(pieces)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(shared.value.log_prob))
            for table in _gathered(batches, SCORED_WORDS):
                spelled = [b" " + w for w in table["word"].to_pylist()]
                total += log_likelihood(spelled, shared.value, np.ones(len(spelled)))[1]
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["piece", "uses"])

        rows = (words.filter("seen > 0").select("word").mapInArrow(expect, "piece int, uses double")
                .groupBy("piece").agg(F.sum("uses")).collect())
        counts = np.zeros(len(pieces.log_prob))
        for piece, uses in rows:
            counts[piece] = uses
        pieces = pieces.with_counts(counts)
    return pieces


@dataclass(frozen=True)
class Totals:
    """Training totals: word tokens, texts (each ends with one end token) and distinct words."""

    words: int
    texts: int
    distinct: int

    @property
    def tokens(self) -> int:
        return self.words + self.texts

    def base(self, seen: Column | int) -> Column:
        """Log10 probability of a token under add-one counts."""
        kinds = self.distinct + (self.texts > 0)
        return F.log10((F.lit(seen) if isinstance(seen, int) else seen) + 1) - math.log10(self.tokens + kinds + 1)

    @property
    def end(self) -> float:
        return (self.texts + 0.5) / (self.tokens + 1)


def _word_scores(words: DataFrame, pieces: Pieces, totals: Totals) -> DataFrame:
    """``word, total, seen, log_prob``: log10 probability of each word."""
    shared = words.sparkSession.sparkContext.broadcast(pieces)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches, SCORED_WORDS):
            spelled = log_likelihood([b" " + w for w in table["word"].to_pylist()], shared.value)[0]
            seen = table["seen"].to_numpy()
            rest = math.log(DISCOUNT * totals.distinct / totals.words) if totals.words else 0.0
            known = np.log(np.maximum(seen - DISCOUNT, 1e-300) / max(1, totals.words))
            log_prob = (np.logaddexp(known, rest + spelled) + math.log1p(-totals.end)) / math.log(10)
            yield from table.append_column("log_prob", pa.array(log_prob)).to_batches()

    return words.select("word", "total", "seen").mapInArrow(
        score, "word binary, total long, seen long, log_prob double")


def score_documents(documents: DataFrame, pieces: Pieces, train: Column, text_col: str = "text",
                    max_shared_words: int = 200_000) -> DataFrame:
    """Log10 probability of every text under the subword lattice model.

    Learns from the rows where ``train`` is true (NULL: not) and scores all
    rows.  Returns the input columns except ``text_col``, plus ``n_tokens``
    (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one word counts) and ``score``;
    input columns of these names are replaced.

    NULL and empty texts hold the end token alone.  Repeated rows are scored
    singly.  Without training rows the lattice keeps the vocabulary's ranks.
    At most ``max_shared_words`` words are frequent enough to be broadcast.
    """
    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    counts = written_table(word_counts(documents, text_col, train), "word-counts")
    seen, distinct, total = counts.agg(
        F.coalesce(F.sum("seen"), F.lit(0)), F.count(F.when(F.col("seen") > 0, 1)),
        F.coalesce(F.sum("total"), F.lit(0))).first()
    totals = Totals(seen, documents.filter(train).count(), distinct)
    words = written_table(_word_scores(counts, fit_pieces(counts, pieces), totals).withColumn(
        "base", totals.base(F.col("seen"))), "word-scores")
    # More than total / max_shared_words occurrences: fewer than max_shared_words words.
    frequent = words.filter(F.col("total") * max_shared_words > total)
    shared = documents.sparkSession.sparkContext.broadcast(
        {bytes(r["word"]): (r["seen"] > 0, r["base"], r["log_prob"]) for r in frequent.toLocalIterator()})

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                row, word, times, owner, sums = [], [], [], [], []
                for i, (number, text) in enumerate(zip(part[0].to_pylist(), part[1])):
                    tokens = words_of(text.as_py())
                    known, base, prob, rare = 0, 0.0, 0.0, []
                    for w, n in Counter(tokens).items():
                        if found := table.get(w):
                            known += n * found[0]
                            base += n * found[1]
                            prob += n * found[2]
                        else:
                            rare.append((w, n))
                    # A key with a space meets no word and spreads over the join's tasks.
                    row += [number] * (len(rare) + 1)
                    word.append(b" %d" % number)
                    word += [w for w, _ in rare]
                    times.append(0)
                    times += [n for _, n in rare]
                    owner += [i, *[None] * len(rare)]
                    sums.append((len(tokens) + 1, known, base, prob))
                take = pa.array(owner, pa.int32())
                columns = [pa.array(c) for c in np.array(sums, float).reshape(-1, 4).T]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row, pa.int64()), pa.array(word, pa.binary()), pa.array(times, pa.int32()),
                     part[2].take(take), *(c.take(take) for c in columns)],
                    ["_row", "word", "_times", "_other", "_tokens", "_known", "_base", "_prob"])

    other = [c for c in documents.columns if c not in (text_col, *names)]
    kept = documents.select(F.monotonically_increasing_id().alias("_row"), F.col(text_col),
                            F.struct(F.lit(True).alias("_"), *other).alias("_other"))
    schema = (f"_row long, word binary, _times int, _other {kept.schema['_other'].dataType.simpleString()}, "
              "_tokens double, _known double, _base double, _prob double")
    looked_up = kept.mapInArrow(look_up, schema).join(words.drop("total"), "word", "left")
    add = lambda own, joined: F.sum(F.coalesce(F.col(own), F.col("_times") * joined))
    end_known = int(totals.texts > 0)
    return (
        looked_up.groupBy("_row").agg(
            F.first("_other", ignorenulls=True).alias("_other"),
            F.sum("_tokens").cast("long").alias("n_tokens"),
            (add("_known", (F.col("seen") > 0).cast("int")) + end_known).cast("long").alias("n_known"),
            F.lit(totals.tokens).cast("long").alias("train_tokens"),
            (add("_base", F.col("base")) + totals.base(totals.texts)).alias("base_score"),
            (add("_prob", F.col("log_prob")) + math.log10(totals.end)).alias("score"))
        .select(*(F.col("_other")[c].alias(c) for c in other), *names)
    )
