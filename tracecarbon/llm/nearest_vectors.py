"""Nearest vectors by largest inner product, with multiprobe p-stable hashing.

One more coordinate gives all vectors the same length, so that the largest
inner product becomes the smallest Euclidean distance.  Projections on Gaussian
directions, cut into cells of fixed width, then place every vector in one bucket
per hash table.  Differences of projections are themselves Gaussian with the
distance as scale, which tells how likely each bucket near a query holds a
neighbour: a query visits buckets in that order (Lv et al., 2007).  Candidates
of all tables are ranked by their exact inner product.

How many buckets a query visits follows from a few pilot queries, whose exact
neighbours among all vectors are known from one linear pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracecarbon.llm.embedding_dedup import is_usable_vector
from tracecarbon.llm.words import mix
from tracecarbon.sources.files import written_table

#: Queries whose exact neighbours fix the number of probes.
PILOT_QUERIES = 128
#: Numbers in the vectors of one region of buckets, which are searched together.
REGION = 1 << 22
#: Candidates that the search of a region holds before it keeps only the best of each query.
HELD = 1 << 21
#: Width of a cell, in lengths of the longest vector.
CELL = 2.5
#: Cells on either side of a query's own that may be visited.
REACH = 2
MAX_PROBES = 2048


def _rows(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def normal_below(z: np.ndarray) -> np.ndarray:
    """Standard normal distribution function, to about 1e-4 (Page, 1977)."""
    return 1 / (1 + np.exp(-np.clip(z * (1.5957691 + 0.0713548 * z * z), -500, 500)))


@dataclass(frozen=True)
class PStableTables:
    """Hash tables for vectors up to ``longest``; neighbours are expected at ``distance`` (on unit length)."""

    longest: float
    projections: int
    tables: int
    seed: int
    distance: float = 1.0
    probes: int = 1

    def _draw(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rng = np.random.default_rng([self.seed, size])
        n = self.tables * self.projections
        directions, shifts = rng.standard_normal((size + 1, n)), rng.random(n) * CELL
        return directions, shifts, rng.integers(1 << 62, size=n, dtype=np.int64) * 2 + 1

    def codes(self, x: np.ndarray) -> np.ndarray:
        """Bucket of every row in each table."""
        directions, shifts, factors = self._draw(x.shape[1])
        x = x / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (x * x).sum(1)))
        cells = np.floor((np.column_stack([x, rest]) @ directions + shifts) / CELL).astype(np.int64)
        return (cells * factors).reshape(len(x), self.tables, -1).sum(2)

    def probe_sequences(self, q: np.ndarray) -> np.ndarray:
        """Buckets to visit for every query and table, the likeliest to hold a neighbour first.

        A bucket's chance is the product of those of its cells, so the best
        buckets on all projections extend the best ones on the first few.
        """
        directions, shifts, factors = self._draw(q.shape[1])
        q = q / np.sqrt((q * q).sum(1))[:, None]
        at = (q @ directions[:-1] + shifts) / CELL
        own = np.floor(at)
        moves = np.arange(-REACH, REACH + 1)
        low = (own - at)[:, :, None] + moves
        scale = CELL / self.distance
        chance = np.log(np.maximum(normal_below((low + 1) * scale) - normal_below(low * scale), 1e-30))
        code = (own.astype(np.int64)[:, :, None] + moves) * factors[:, None]
        chance, code = (c.reshape(len(q) * self.tables, self.projections, -1) for c in (chance, code))
        total, codes = np.zeros((len(chance), 1)), np.zeros((len(chance), 1), np.int64)
        for i in range(self.projections):
            total = (total[:, :, None] + chance[:, i, None]).reshape(len(total), -1)
            codes = (codes[:, :, None] + code[:, i, None]).reshape(len(total), -1)
            best = np.argsort(-total, axis=1, kind="stable")[:, : self.probes]
            total, codes = (np.take_along_axis(c, best, 1) for c in (total, codes))
        return codes.reshape(len(q), self.tables, -1)


def best_of_query(query: np.ndarray, score: np.ndarray, most: int, slack: float) -> np.ndarray:
    """Places of each query's ``most`` highest scores, with all others less than ``slack`` below the last."""
    order = np.lexsort((-score, query))
    q, s = query[order], score[order]
    begins = np.flatnonzero(np.append(True, q[1:] != q[:-1])) if len(q) else np.zeros(0, int)
    sizes = np.diff(np.append(begins, len(q)))
    last = s[begins + np.minimum(sizes, most) - 1]
    return order[s >= np.repeat(last, sizes) - slack]


def _exact_pilots(pilots: np.ndarray, most: int):
    """Table function: the vectors of a partition with the highest inner products with the pilot queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = pilots.shape[1]
        q, s, ids, x = np.zeros(0, int), np.zeros(0), np.zeros(0, object), np.zeros((0, size))
        for batch in batches:
            own = _rows(batch["vector"], size)
            score = pilots @ own.T
            near = np.argpartition(-score, min(most, len(own)) - 1, axis=1)[:, :most]
            rows = np.repeat(np.arange(len(pilots)), near.shape[1])
            q, s = np.append(q, rows), np.append(s, score[rows, near.ravel()])
            ids = np.append(ids, np.array(batch["id"].to_pylist(), object)[near.ravel()])
            x = np.concatenate([x, own[near.ravel()]])
            kept = best_of_query(q, s, most, 0)
            q, s, ids, x = q[kept], s[kept], ids[kept], x[kept]
        if len(q):
            yield pa.record_batch({"pilot": pa.array(q, pa.int32()), "id": pa.array(ids.tolist()), "score": s, "vector": pa.array(list(x))})

    return search


def fit_probes(index: DataFrame, queries: DataFrame, tables: PStableTables, size: int, most: int, recall: float) -> PStableTables:
    """Set the expected distance and the number of probes that finds the pilots' neighbours.

    ``index`` and ``queries`` hold ``id, vector`` of one length.  Only the
    :data:`PILOT_QUERIES` queries with the lowest hashes and their ``most``
    neighbours come to the driver.
    """
    pilots = queries.orderBy(F.xxhash64("id"), "id").limit(PILOT_QUERIES).toArrow()
    ids, q = pilots["id"].to_pylist(), _rows(pilots["vector"], size)
    kind = index.schema["id"].dataType.simpleString()
    nearest = index.mapInArrow(_exact_pilots(q, most + 1), f"pilot int, id {kind}, score double, vector array<double>")
    rank = F.row_number().over(Window.partitionBy("pilot").orderBy(F.desc("score"), "id"))
    found = nearest.withColumn("rank", rank).filter(F.col("rank") <= most + 1).toArrow()
    pilot = found["pilot"].to_numpy()
    other = np.array([ids[p] != i for p, i in zip(pilot.tolist(), found["id"].to_pylist())], bool)
    if not other.any():
        return tables
    x, pilot = _rows(found["vector"], size)[other], pilot[other]
    cosine = found["score"].to_numpy()[other] / (tables.longest * np.sqrt((q * q).sum(1))[pilot])
    tables = replace(tables, distance=max(0.05, float(np.median(np.sqrt(np.maximum(0, 2 - 2 * cosine))))), probes=MAX_PROBES)
    visits, codes = tables.probe_sequences(q), tables.codes(x)
    step = np.full(len(x), MAX_PROBES)
    for i, p in enumerate(pilot):
        hit = (visits[p] == codes[i][:, None]).any(0)
        step[i] = np.argmax(hit) if hit.any() else MAX_PROBES
    return replace(tables, probes=min(MAX_PROBES, 1 + int(np.quantile(step, recall, method="higher"))))


def _region(codes: np.ndarray, regions: int) -> np.ndarray:
    return (mix(codes.view(np.uint64)) % np.uint64(regions)).astype(np.int32)


def _placer(tables: PStableTables, size: int, regions: int):
    """Column function: region and bucket of a vector in every table."""

    @F.arrow_udf("array<struct<region:int,code:bigint>>")
    def place(vectors: pa.Array) -> pa.Array:
        codes = np.ascontiguousarray(tables.codes(_rows(vectors, size))).ravel()
        places = pa.StructArray.from_arrays([pa.array(_region(codes, regions)), pa.array(codes)], ["region", "code"])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * tables.tables), places)

    return place


def _visitor(tables: PStableTables, size: int, regions: int):
    """Column function: regions that a query visits, with the buckets there."""
    kind = pa.list_(pa.struct([("table", pa.int32()), ("region", pa.int32()), ("codes", pa.list_(pa.int64()))]))

    @F.arrow_udf("array<struct<table:int,region:int,codes:array<bigint>>>")
    def visit(vectors: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(vectors), 64):
            for query in tables.probe_sequences(_rows(vectors.slice(at, 64), size)):
                rows = []
                for table, codes in enumerate(query):
                    region = _region(codes, regions)
                    order = np.argsort(region, kind="stable")
                    cuts = np.flatnonzero(np.diff(region[order])) + 1
                    rows += [{"table": table, "region": int(region[part[0]]), "codes": codes[part]} for part in np.split(order, cuts)]
                out.append(rows)
        return pa.array(out, kind)

    return visit


def _searcher(size: int, most: int, id_type: pa.DataType):
    """Search the visited buckets of one region: exact inner products of each query's best candidates."""

    def search(index: pa.Table, asks: pa.Table) -> pa.Table:
        empty = pa.table({"query": pa.array([], pa.int64()), "id": pa.array([], id_type), "score": pa.array([], pa.float64())})
        if not index.num_rows or not asks.num_rows:
            return empty
        index = index.sort_by("code")
        x, q = _rows(index["vector"], size), _rows(asks["vector"], size)
        buckets, begins = np.unique(index["code"].to_numpy(), return_index=True)
        ends = np.append(begins[1:], len(x))
        codes = asks["codes"].combine_chunks()
        who = np.repeat(np.arange(len(q)), codes.value_lengths().to_numpy())
        code = codes.flatten().to_numpy()
        bucket = np.minimum(np.searchsorted(buckets, code), len(buckets) - 1)
        hit = buckets[bucket] == code
        who, bucket = who[hit], bucket[hit]
        order = np.argsort(bucket, kind="stable")
        who, bucket = who[order], bucket[order]
        slack = 1e-9 * np.sqrt((x * x).sum(1).max() * (q * q).sum(1).max())
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        held = best = 0

        def best_found() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            a, b, score = (np.concatenate(c) for c in zip(*found))
            kept = best_of_query(a, score, most, slack)
            return a[kept], b[kept], score[kept]

        for part in np.split(np.arange(len(who)), np.flatnonzero(np.diff(bucket)) + 1) if len(who) else ():
            first, last = begins[bucket[part[0]]], ends[bucket[part[0]]]
            step = max(1, (1 << 22) // (last - first))
            for at in range(0, len(part), step):
                rows = who[part[at: at + step]]
                score = q[rows] @ x[first:last].T
                if last - first > most:
                    low = -np.partition(-score, most - 1, axis=1)[:, most - 1: most] - slack
                    a, b = np.nonzero(score >= low)
                else:
                    a, b = (i.ravel() for i in np.indices(score.shape))
                found.append((rows[a], first + b, score[a, b]))
                held += len(a)
                # A query visits many buckets, each with as many candidates as are wanted in all.
                if held > HELD + 2 * best:
                    found = [best_found()]
                    held = best = len(found[0][0])
        if not found:
            return empty
        a, b, _ = best_found()
        # Summed in the same order for equal vectors, so that ties stay ties.
        score = np.concatenate([(q[a[i: i + 65536]] * x[b[i: i + 65536]]).sum(1) for i in range(0, len(a), 65536)])
        return pa.table({"query": asks["query"].take(pa.array(a)), "id": index["id"].take(pa.array(b)), "score": score})

    return search


def _search_size(index: DataFrame, asked: DataFrame, size: int, most: int, tables: int, recall: float, seed: int) -> DataFrame:
    """Candidates ``query, id, score`` for the distinct query vectors of one length."""
    index = index.filter(F.size("vector") == size).select("id", "vector")
    asked = asked.filter(F.size("vector") == size).select("query", "id", "vector")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v.cast("double") * v.cast("double")))
    n, longest = index.agg(F.count(F.lit(1)), F.max(norm)).first()
    layout = PStableTables(longest * (1 + 1e-12), max(1, math.ceil(math.log2(max(2, n / 256)))), tables, seed)
    layout = fit_probes(index, asked, layout, size, most - 1, recall)
    together = max(1, REGION // size)
    regions = math.ceil(n / together)

    placed = written_table(index.select("id", "vector", F.posexplode(_placer(layout, size, regions)("vector")).alias("table", "p"))
                           .select("id", "vector", "table", "p.*"), "vector-buckets")
    visits = written_table(asked.select("query", "vector", F.explode(_visitor(layout, size, regions)("vector")).alias("p"))
                           .select("query", "vector", "p.*"), "query-probes")
    # Both sides of a crowded region are cut into blocks, and every block meets every other one.
    region = ["table", "region"]
    blocks = (placed.groupBy(*region).agg(F.ceil(F.count(F.lit(1)) / (2 * together)).cast("int").alias("index_blocks"))
              .join(visits.groupBy(*region).agg(F.ceil(F.count(F.lit(1)) / (2 * together)).cast("int").alias("query_blocks")), region))
    every = lambda c: F.explode(F.sequence(F.lit(0), F.col(c) - 1))
    own = lambda row, c: F.pmod(F.xxhash64(row), F.col(c)).cast("int")
    left = placed.join(blocks, region).withColumn("a", own("id", "index_blocks")).withColumn("b", every("query_blocks"))
    right = visits.join(blocks, region).withColumn("b", own("query", "query_blocks")).withColumn("a", every("index_blocks"))
    id_type = index.schema["id"].dataType
    key = [*region, "a", "b"]
    return left.select(*key, "id", "vector", "code").groupBy(*key).cogroup(
        right.select(*key, "query", "vector", "codes").groupBy(*key)
    ).applyInArrow(_drop_key(_searcher(size, most, index.limit(0).toArrow().schema.field("id").type)),
                   f"query long, id {id_type.simpleString()}, score double")


def _drop_key(search):
    def with_key(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        return search(left, right)

    return with_key


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                    tables: int = 4, recall: float = 0.97, seed: int = 0) -> DataFrame:
    """The ``k`` nearest vectors of every row for which ``is_query`` holds, by largest inner product.

    Returns ``query_id, rank, <id_col>, score``: rank 1 is the nearest, equal
    scores are ranked by id, and ``score`` is the inner product in double
    precision.  A query is not its own neighbour, but equal vectors with other
    ids are.  A query with fewer than ``k`` candidates gets all that are found.

    The search is approximate: the number of probes is set so that pilot
    queries find ``recall`` of their neighbours.  Scores are exact.

    Vectors that are NULL, empty or zero or hold NULL or non-finite components
    take no part, nor do rows without an id.  Vectors of different length are
    not compared.  Ids should be unique; other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
                          ).filter(F.col("id").isNotNull() & is_usable_vector(F.col("vector")))
    rows = rows.withColumn("query", F.xxhash64("vector"))
    # Of equal vectors, only the first ones can be among the k nearest of any query.
    copy = F.row_number().over(Window.partitionBy("query", "vector").orderBy("id"))
    index = written_table(rows.drop("asks").withColumn("copy", copy).filter(F.col("copy") <= k + 1).drop("copy"), "search-index")
    asking = rows.filter("asks")
    asked = written_table(asking.groupBy("query").agg(F.min("id").alias("id"), F.first("vector").alias("vector")), "search-queries")
    found = None
    for (size,) in asked.select(F.size("vector")).distinct().collect():
        part = _search_size(index, asked, size, k + 1, tables, recall, seed)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = index.select("query", "id", F.lit(0.0).alias("score")).limit(0)
    best = found.groupBy("query").agg(F.sort_array(F.collect_set(F.struct((-F.col("score")).alias("d"), "id"))).alias("near"))
    return (
        asking.select("id", "query").join(best.select("query", F.slice("near", 1, k + 1).alias("near")), "query")
        .select(F.col("id").alias("query_id"), F.posexplode(F.slice(F.filter("near", lambda c: c.id != F.col("id")), 1, k)).alias("rank", "c"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("c.id").alias(id_col), (-F.col("c.d")).alias("score"))
    )
