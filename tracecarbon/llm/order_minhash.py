"""Near-duplicate documents by order min-hash.

A document is the sequence of its word k-mers, repeated ones told apart by
their occurrence number.  Each of several hash functions picks the k-mers with
the smallest values; picked in text order they form one key.  Documents whose
words agree in content and order share keys with high probability, which makes
the keys sensitive to edit similarity (Marcais et al., 2019).  Candidates are
verified by a banded alignment of their words.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracecarbon.llm.alignment import edit_similarity
from tracecarbon.llm.words import hash_words, mix, ngram_hashes, slices, text_bytes
from tracecarbon.operators.graph import connected_components
from tracecarbon.sources.files import discard_table, written_table

SKETCH = "struct<n_words:int,h1:bigint,h2:bigint,length:int,split:int,keys:array<bigint>,filled:binary>"
#: Bins that the words of a text fill, by the lowest bits of their hashes.
BINS = 2048
#: Counters for the further occurrences of repeated words, by other bits of their hashes.
COUNTERS = 128
#: Texts below so many words have too few runs of ``k`` words left after edits: theirs are shorter.
SHORT_TEXT, SHORT_K = 100, 3
#: Members of a large bucket that one task compares with each other, and how many of them it takes at once.
BLOCK, ROWS_AT_ONCE = 2048, 256
#: Pairs of texts whose profiles are compared at once.
PAIRS_AT_ONCE = 4096


def occurrence_labelled(grams: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes of k-mers that tell repeated ones of a document apart."""
    order = np.lexsort((owner, grams))
    g, d = grams[order], owner[order]
    again = np.append(False, (g[1:] == g[:-1]) & (d[1:] == d[:-1]))
    if not again.any():
        return grams
    at = np.arange(len(g))
    number = at - np.maximum.accumulate(np.where(again, 0, at))
    out = np.empty_like(grams)
    out[order] = np.where(again, mix(g + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), g)
    return out


def order_minhash(texts: pa.Array, k: int, picks: int, tables: int, seed: int
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of words, two hashes of them, and the keys of each text; texts without words have zeros."""
    words = hash_words(*text_bytes(texts))
    counts = np.diff(words.first)
    grams = np.maximum(counts - k + 1, np.minimum(counts, 1))  # a short text is one k-mer
    full = np.flatnonzero(counts)
    keys = np.zeros((len(counts), tables), np.int64)
    whole = np.zeros((2, len(counts)), np.uint64)
    if not len(full):
        return counts.astype(np.int32), *whole.view(np.int64), keys
    place = np.repeat(np.arange(len(counts)), counts)
    at = (np.arange(len(place)) - words.first[place]).astype(np.uint64)
    for i in (0, 1):
        whole[i, full] = np.add.reduceat(mix(words.hashes + mix(at + np.uint64(i << 40))), words.first[full])
    short = np.flatnonzero((counts > 0) & (counts < k))
    every = np.append(ngram_hashes(words.hashes, k), np.zeros(min(k - 1, len(place)), np.uint64))
    inside = at + np.uint64(k) <= counts[place].astype(np.uint64)
    every[words.first[short]] = whole[0, short]
    inside[words.first[short]] = True
    owner = np.repeat(full, grams[full])
    labelled = occurrence_labelled(every[inside], owner)
    starts = np.cumsum(grams[full]) - grams[full]
    spread = np.repeat(np.arange(len(full)), grams[full])
    factors = np.random.default_rng(seed).integers(1 << 62, size=tables, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    top = np.uint64(2**64 - 1)
    for t, factor in enumerate(factors):
        values = labelled * factor
        positions = np.empty((picks, len(full)), np.int64)
        for p in range(picks):
            low = np.minimum.reduceat(values, starts)
            found = np.flatnonzero(values == low[spread])
            positions[p, spread[found]] = found  # texts with fewer k-mers repeat their last one
            values[found] = top
        positions.sort(axis=0)
        key = np.uint64(t)
        for p in range(picks):
            key = mix(key + labelled[positions[p]])
        keys[full, t] = key.view(np.int64)
    return counts.astype(np.int32), *whole.view(np.int64), keys


def filled_bins(texts: pa.Array) -> np.ndarray:
    """Which bins the words of each text fill, packed into bits."""
    words = hash_words(*text_bytes(texts))
    place = np.repeat(np.arange(len(texts)), np.diff(words.first))
    filled = np.zeros(len(texts) * BINS, bool)
    filled[place * BINS + (words.hashes & np.uint64(BINS - 1)).astype(np.int64)] = True
    return np.packbits(filled.reshape(-1, BINS), axis=1)


def repeated_words(texts: pa.Array) -> np.ndarray:
    """How often words occur in each text beyond their first time, in ``COUNTERS`` counters that stop at 255."""
    words = hash_words(*text_bytes(texts))
    place = np.repeat(np.arange(len(texts)), np.diff(words.first))
    order = np.lexsort((words.hashes, place))
    word, text = words.hashes[order], place[order]
    again = np.flatnonzero((word[1:] == word[:-1]) & (text[1:] == text[:-1])) + 1
    counter = text[again] * COUNTERS + (word[again] // np.uint64(BINS) % np.uint64(COUNTERS)).astype(np.int64)
    return np.bincount(counter, minlength=len(texts) * COUNTERS).clip(0, 255).astype(np.uint8).reshape(-1, COUNTERS)


def fewest_edits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Edits that the texts of each row differ by at least, from their profiles: filled bins, then counters of repeated words.

    An edit takes one word out of a text, which empties one bin or lowers one counter.
    """
    bins = BINS // 8

    def missing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(a[:, :bins] & ~b[:, :bins]).sum(1, dtype=np.int64) + (np.maximum(a, b) - b)[:, bins:].sum(1, dtype=np.int64)

    return np.maximum(missing(a, b), missing(b, a))


def within_reach(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of all texts of ``a`` and ``b`` (filled bins and word counts) that may be ``least`` similar to each other.

    An edit empties one bin at most, so similar texts have nearly all their
    filled bins in common; a matrix product counts these for all pairs.
    """
    most = np.float32(1 - least) * np.maximum(n_a[:, None], n_b).astype(np.float32) + np.float32(0.01)
    need = np.maximum(a.sum(1)[:, None], b.sum(1)) - most
    return np.nonzero((a @ b.T >= need) & (np.abs(n_a[:, None] - n_b) <= most))


def pairs_within_reach(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """:func:`within_reach` for profiles, for a few texts of ``a`` at a time so that its tables stay small.

    Pairs whose repeated words leave no room for the similarity are left out too.
    """
    bins = BINS // 8
    other = np.unpackbits(b[:, :bins], axis=1).astype(np.float32)
    found = [np.zeros((2, 0), np.int64)]
    for at in range(0, len(a), ROWS_AT_ONCE):
        rows = slice(at, at + ROWS_AT_ONCE)
        x, y = within_reach(np.unpackbits(a[rows, :bins], axis=1).astype(np.float32), other, n_a[rows], n_b, least)
        for i in range(0, len(x), PAIRS_AT_ONCE):
            p, q = x[i: i + PAIRS_AT_ONCE] + at, y[i: i + PAIRS_AT_ONCE]
            near = fewest_edits(a[p], b[q]) <= (1 - least) * np.maximum(n_a[p], n_b[q]) + 0.01
            found.append(np.stack([p[near], q[near]]))
    x, y = np.concatenate(found, axis=1)
    return x, y


def _profiles(column: pa.Array) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), len(rows[0]) if rows else BINS // 8)


def _may_be_similar(least: float):
    """Column function: whether the profiles of two texts leave room for the similarity."""

    @F.arrow_udf("boolean")
    def test(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
        longer = np.maximum(n_a.to_numpy(), n_b.to_numpy())
        return pa.array(fewest_edits(_profiles(a), _profiles(b)) <= (1 - least) * longer + 0.01)

    return test


def _pair_finder(least: float):
    """Column function: places of the members that a bucket still has to compare."""
    kind = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))

    @F.arrow_udf("array<struct<a:int,b:int>>")
    def find(members: pa.Array) -> pa.Array:
        values = members.flatten()
        n, asks = (values.field(c).to_numpy(zero_copy_only=False) for c in ("n_words", "asks"))
        groups = values.field("component").dictionary_encode().indices.to_numpy()
        bits = _profiles(values.field("filled"))
        sizes, firsts, seconds = [], [], []
        end = 0
        for size in members.value_lengths().to_pylist():
            at, end = end, end + size
            own, other = at + np.flatnonzero(asks[at:end]), at + np.flatnonzero(~asks[at:end])
            x, y = pairs_within_reach(bits[own], bits[other], n[own], n[other], least)
            apart = groups[own][x] != groups[other][y]
            x, y = x[apart], y[apart]
            sizes.append(len(x))
            firsts.append(own[x] - at)
            seconds.append(other[y] - at)
        pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(c).astype(np.int32)) for c in (firsts, seconds)], ["a", "b"])
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pairs).cast(kind)

    return find


def remaining_pairs(placed: DataFrame, profiles: DataFrame, least: float) -> DataFrame:
    """All pairs ``a, b`` of a common bucket that lie in different groups and may be similar.

    ``placed`` has ``key, id, n_words, component``.  Members outside a
    bucket's largest group ask all members; both sides are cut into blocks, so
    that no task holds a whole large bucket.
    """
    groups = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("size"))
    buckets = groups.groupBy("key").agg(
        F.max(F.struct("size", "component")).alias("largest"), F.sum("size").alias("all")
    ).select("key", F.col("largest.component").alias("largest"), F.ceil(F.col("all") / BLOCK).cast("int").alias("blocks"),
             F.ceil((F.col("all") - F.col("largest.size")) / BLOCK).cast("int").alias("ask_blocks"))
    # A document may be in many buckets: its profile is looked up once for all of them.
    member = (
        placed.join(buckets, "key").groupBy("id").agg(F.collect_list(F.struct("key", "n_words", "component", "largest", "blocks", "ask_blocks")).alias("b"))
        .join(profiles, "id").select("id", "filled", F.explode("b").alias("b")).select("id", "filled", "b.*"))
    turn = F.xxhash64("id")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["key", "x", "y", F.struct("id", "component", "n_words", "filled", "asks").alias("member")]
    asking = (member.filter("component != largest").withColumn("x", F.pmod(turn, "ask_blocks").cast("int"))
              .withColumn("y", every("blocks")).withColumn("asks", F.lit(True)).select(*columns))
    asked = (member.withColumn("y", F.pmod(turn, "blocks").cast("int"))
             .withColumn("x", every("ask_blocks")).withColumn("asks", F.lit(False)).select(*columns))
    return (
        asking.unionByName(asked).groupBy("key", "x", "y").agg(F.collect_list("member").alias("members"))
        .withColumn("pairs", _pair_finder(least)("members"))
        .select(F.explode(F.expr("transform(pairs, p -> struct(members[p.a].id AS a, members[p.b].id AS b))")).alias("p"))
        .select(F.least("p.a", "p.b").alias("a"), F.greatest("p.a", "p.b").alias("b")).distinct()
    )


def table_count(min_similarity: float, k: int, picks: int, miss: float) -> int:
    """Tables in which two long texts at ``min_similarity`` share no key with probability ``miss`` at most."""
    equal = min_similarity**k  # runs without an edit
    same = (equal / (2 - equal)) ** picks
    return max(1, math.ceil(math.log(miss) / math.log1p(-same))) if same < 1 else 1


def _sketcher(k: int, picks: int, tables: int, seed: int, min_similarity: float):
    """Column function: word count, hashes, length class, keys and profile of a text.

    Similar texts are in the same length class or in neighbouring ones, and
    meet in the lower class's successor or in the class itself.  The keys of
    short texts come from shorter runs.  At the border between both, the first
    ``split`` keys hold for a text's own class and the others for the next.
    """
    step = -math.log(min_similarity) if min_similarity < 1 else 1e-9
    last_short = int(math.log(SHORT_TEXT) / step)

    def parts(texts: pa.Array) -> dict[str, list]:
        counts, h1, h2, keys = order_minhash(texts, k, picks, tables, seed)
        length = (np.log(np.maximum(counts, 1)) / step).astype(np.int32)
        keys = list(keys)
        short = np.flatnonzero(length <= last_short)
        split = np.where(length == last_short, tables, 0).astype(np.int32)
        if len(short) and k > SHORT_K:
            own = order_minhash(texts.take(pa.array(short)), SHORT_K, picks, tables, seed + 1)[3]
            for i, row in zip(short.tolist(), own):
                keys[i] = np.append(row, keys[i]) if split[i] else row
        else:
            split[:] = 0
        return {"n_words": counts, "h1": h1, "h2": h2, "length": length, "split": split, "keys": keys,
                "filled": [row.tobytes() for row in np.hstack([filled_bins(texts), repeated_words(texts)])]}

    @F.arrow_udf(SKETCH)
    def sketch(texts: pa.Array) -> pa.Array:
        rows = [parts(part) for part in slices(texts, 1 << 18)]
        flat = {c: np.concatenate([r[c] for r in rows]) for c in ("n_words", "h1", "h2", "length", "split")}
        keys = [row for r in rows for row in r["keys"]]
        ends = np.append(0, np.cumsum([len(row) for row in keys])).astype(np.int32)
        columns = {c: pa.array(v) for c, v in flat.items()}
        columns["keys"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64)))
        columns["filled"] = pa.array([row for r in rows for row in r["filled"]], pa.binary())
        return pa.StructArray.from_arrays([*columns.values()], [*columns])

    return sketch


def _similarity(least: float):
    """Column function: edit similarity of two texts, NULL if below ``least``."""

    @F.arrow_udf("double")
    def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for part in slices(a, 1 << 20):
            x, y = (hash_words(*text_bytes(t)) for t in (part, b.slice(len(out), len(part))))
            out += [edit_similarity(x.hashes[x.first[i]: x.first[i + 1]], y.hashes[y.first[i]: y.first[i + 1]], least)
                    for i in range(len(part))]
        return pa.array(out, pa.float64())

    return similarity


def open_buckets(placed: DataFrame) -> DataFrame:
    """Rows ``key, id, n_words, component`` of buckets that span several groups, with a ``pivot`` from the largest one."""
    bucket = Window.partitionBy("key")
    rank = F.struct((-F.col("size")).alias("rank"), "component", "id", "n_words")
    return (
        placed.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("key", "component")))
        .withColumns({"pivot": F.min(rank).over(bucket), "low": F.min("component").over(bucket), "high": F.max("component").over(bucket)})
        .filter("low < high").select("key", "id", "n_words", "component", "pivot"))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 5,
                    min_similarity: float = 0.8, picks: int = 2, miss: float = 0.05, seed: int = 0) -> DataFrame:
    """Group documents whose words are at least ``min_similarity`` edit-similar.

    Returns ``id_col``, ``class_id`` (the smallest id of the group) and
    ``kept`` (the document with that id), one row per input row.  Edit
    similarity is one minus the edit distance in words over the longer length;
    case and punctuation do not count.  Groups are connected: a link between
    any two members joins their groups.

    The number of hash tables follows from ``miss``, the chance that two long
    texts right at ``min_similarity``, with edits anywhere, are never compared.
    More similar texts are missed far less often.

    Texts with equal words are compared once.  At first every document is
    compared with one pivot that it meets in a bucket of candidates.  Buckets
    that still span several groups then take a pivot from their largest group,
    with which the members of all other groups are compared, and another one in
    every round.  Once pivots find few links, all remaining pairs between
    groups of a bucket are compared.  Only pairs whose words leave room
    for the similarity are aligned.  NULL, empty and wordless texts, and rows
    without an id, stay alone and are kept.  Rows that share an id count as
    one document.
    """
    names = F.col(id_col)
    tables = table_count(min_similarity, k, picks, miss)
    sketches = written_table(
        documents.select(names.alias("id"), _sketcher(k, picks, tables, seed, min_similarity)(F.col(text_col)).alias("s"))
        .select("id", "s.*"), "order-minhash")
    worded = sketches.filter("id IS NOT NULL AND (h1 != 0 OR h2 != 0)")
    classes = written_table(worded.groupBy("h1", "h2").agg(F.min("id").alias("rep")), "equal-texts")
    first = worded.join(classes, (worded.id == classes.rep) & (worded.h1 == classes.h1) & (worded.h2 == classes.h2), "left_semi")
    both = F.array(F.col("length"), F.col("length") + 1)
    lengths = F.when(F.col("split") == 0, both).when(F.col("at") < F.col("split"), F.slice(both, 1, 1)).otherwise(F.slice(both, 2, 1))
    placed = (
        first.select("id", "n_words", "length", "split", F.posexplode("keys").alias("at", "key"))
        .withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("key"))).filter("holders > 1")
        .select("id", "n_words", "key", F.explode(lengths).alias("length"))
        .select("id", "n_words", F.xxhash64("key", "length").alias("key"), F.col("id").alias("component")))
    placed = written_table(open_buckets(placed), "open-buckets")
    members = placed.select("id").distinct()
    profiles = written_table(sketches.select("id", "n_words", "filled").join(members, "id", "left_semi").dropDuplicates(["id"]), "word-profiles")
    texts = written_table(documents.select(names.alias("id"), F.col(text_col).alias("text")).join(members, "id", "left_semi"), "candidate-texts")

    def side(table: DataFrame, end: str) -> DataFrame:
        return table.select(*(F.col(c).alias(end if c == "id" else f"{c}_{end}") for c in table.columns))

    def near_enough(pairs: DataFrame) -> DataFrame:
        return pairs.join(side(profiles, "a"), "a").join(side(profiles, "b"), "b").filter(
            _may_be_similar(min_similarity)("filled_a", "filled_b", "n_words_a", "n_words_b")).select("a", "b")

    def compare(pairs: DataFrame) -> DataFrame:
        return written_table(
            pairs.join(side(texts, "a"), "a").join(side(texts, "b"), "b")
            .select("a", "b", _similarity(min_similarity)("text_a", "text_b").alias("similarity")).filter("similarity IS NOT NULL"), "similar-pairs")

    def join_groups(found: DataFrame, groups: DataFrame | None) -> DataFrame:
        links = found.select("a", "b")
        if groups is not None:
            links = links.unionByName(groups.select(F.col("component").alias("a"), F.col("id").alias("b")))
        joined = written_table(connected_components(links, "a", "b").withColumnRenamed("node", "id"), "near-groups")
        for table in (found, groups):
            if table is not None:
                discard_table(table)
        return joined

    tested = groups = None
    while True:
        # The pivot comes from the bucket's largest group, so that only the members outside it are compared.
        pairs = placed.filter("component != pivot.component").filter(
            F.least("n_words", "pivot.n_words") >= F.greatest("n_words", "pivot.n_words") * min_similarity - 1e-6)
        if tested is None:  # most members of a group meet its first document somewhere: try that one alone
            pairs = pairs.groupBy("id").agg(F.min("pivot.id").alias("p")).select(F.least("p", "id").alias("a"), F.greatest("id", "p").alias("b")).distinct()
        else:
            pairs = pairs.select(F.least("id", "pivot.id").alias("a"), F.greatest("id", "pivot.id").alias("b")).distinct().join(
                tested, ["a", "b"], "left_anti")
        pairs = written_table(pairs, "pivot-pairs")
        found = compare(near_enough(pairs))
        few = found.count() * 100 <= pairs.count()
        left = placed if tested is None else placed.filter("id != pivot.id")  # these pivots have met their whole bucket
        tested = pairs if tested is None else tested.unionByName(pairs)
        groups = join_groups(found, groups)
        left = left.select("key", "id", "n_words").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
        # Buckets within one group have nothing left to find.
        still_open = written_table(open_buckets(left), "open-buckets")
        discard_table(placed)
        placed = still_open
        if few:  # pivots hardly find links any more: compare all that is left at once
            break
    rest = remaining_pairs(placed.drop("pivot"), profiles.select("id", "filled"), min_similarity).join(tested, ["a", "b"], "left_anti")
    groups = join_groups(compare(rest), groups)

    near = written_table(
        classes.join(groups.withColumnRenamed("id", "rep"), "rep", "left")
        .select("h1", "h2", F.coalesce("component", "rep").alias("rep")), "near-classes")
    for table in (placed, profiles, texts, classes, groups):
        discard_table(table)
    return sketches.select("id", "h1", "h2").join(near, ["h1", "h2"], "left").select(
        F.col("id").alias(id_col), F.when(F.col("id").isNotNull(), F.coalesce("rep", "id")).alias("class_id"),
    ).withColumn("kept", F.coalesce(names == F.col("class_id"), F.lit(True)))
