"""Near-duplicate embeddings by random-hyperplane hashing.

The signs of a vector against random hyperplanes form one short code per hash
table.  Vectors that share a code in some table are compared exactly by cosine,
and linked vectors form connected components.  The number of tables follows
from the code length, so that a link right at the threshold is missed with a
fixed small probability at any table size.

Equal vectors are compared once.  A bucket is compared in blocks of bounded
size, which return link counts and a spanning forest instead of the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracecarbon.operators.graph import connected_components
from tracecarbon.sources.files import written_table

#: Vectors compared at once; larger buckets are split into pairs of blocks.
BLOCK = 2048


def table_layout(n_vectors: int, min_cosine: float, miss: float, bucket: int = 512) -> tuple[int, int]:
    """Bits per code and number of tables.

    Unrelated vectors fall into buckets of about ``bucket``; two vectors at
    ``min_cosine`` share no code with probability ``miss`` at most.
    """
    bits = max(1, min(30, math.ceil(math.log2(max(2, n_vectors / bucket)))))
    same = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(miss) / math.log1p(-same))) if same < 1 else 1


def is_usable_vector(vector: Column) -> Column:
    """Column: the vector is present, not all zero, and all its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _codes(bits: int, tables: int, seed: int):
    """Column function: the code of a vector in each table."""

    @F.arrow_udf("array<int>")
    def codes(vectors: pa.Array) -> pa.Array:
        sizes = np.diff(vectors.offsets.to_numpy())
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
        starts = np.cumsum(sizes) - sizes
        out = np.empty((len(vectors), tables), np.int32)
        for size in np.unique(sizes):
            planes = np.random.default_rng([seed, int(size)]).standard_normal((int(size), tables * bits))
            rows = np.flatnonzero(sizes == size)
            signs = values[starts[rows][:, None] + np.arange(size)] @ planes > 0
            out[rows] = signs.reshape(len(rows), tables, bits) @ (1 << np.arange(bits))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * tables),
                                        pa.array(out.ravel()))

    return codes


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable position for each of ``n`` positions linked by ``a``-``b``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(min_cosine: float):
    """Compare the vectors of one block, or of two blocks of the same bucket."""

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        table, lo, hi = key[0].as_py(), key[3].as_py(), key[4].as_py()
        group = group.sort_by("id").combine_chunks()
        ids, weights = group["id"].to_numpy(), group["weight"].to_numpy()
        n = len(ids)
        flat = lambda c: group[c].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
        x, codes, own = flat("vector").astype(float), flat("codes"), group["own"].to_numpy()
        norms = np.sqrt((x * x).sum(1))
        left, right = np.flatnonzero(own == lo), np.flatnonzero(own == hi)
        links = np.zeros(n, np.int64)
        ends_a, ends_b = [], []
        for at in range(0, len(left), 256):
            rows = left[at: at + 256]
            a, b = np.nonzero(x[rows] @ x[right].T / (norms[rows][:, None] * norms[right]) >= min_cosine)
            a, b = rows[a], right[b]
            if lo == hi:
                a, b = a[a < b], b[a < b]
            # A pair may meet in several tables: only the first one counts it.
            first = np.ones(len(a), bool)
            for earlier in range(table):
                first &= codes[a, earlier] != codes[b, earlier]
            links += np.bincount(a[first], weights[b[first]], n).astype(np.int64)
            links += np.bincount(b[first], weights[a[first]], n).astype(np.int64)
            ends_a.append(a)
            ends_b.append(b)
        root = _forest(n, np.concatenate(ends_a), np.concatenate(ends_b)) if ends_a else np.arange(n)
        linked = root != np.arange(n)
        linked |= links > 0
        return pa.table({"id": ids[linked], "root": ids[root[linked]], "links": links[linked]})

    return compare


def link_embeddings(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    min_cosine: float = 0.9, miss: float = 1e-5, seed: int = 0) -> DataFrame:
    """Link vectors with a cosine of at least ``min_cosine`` and find their components.

    Returns the input rows without ``vector_col``, plus ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest id reachable by links,
    itself included) and ``kept`` (the vector with that id); input columns of
    these names are replaced.

    Cosines are computed in double precision.  Vectors that are NULL, empty or
    zero or hold NULL or non-finite components link with nothing, nor do
    vectors of different length.  Rows without an id link with nothing, have
    no component and are kept.  Ids should be unique.
    """
    names = ("n_links", "component_id", "kept")
    usable = is_usable_vector(F.col(vector_col)) & F.col(id_col).isNotNull()
    # Columns to return stay inside one column, so that their names cannot clash with those used here.
    record = F.struct(*(F.col(f"`{c}`") for c in vectors.drop(vector_col, *names).columns))
    rows = vectors.select(
        record.alias("record"), F.col(id_col).alias("id"), F.col(vector_col).alias("vector"),
        F.when(usable, F.xxhash64(vector_col)).alias("_h1"), F.when(usable, F.xxhash64(F.lit(1), vector_col)).alias("_h2"))
    distinct = written_table(
        rows.filter("_h1 IS NOT NULL").groupBy("_h1", "_h2")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"), F.first("vector").alias("vector")),
        "distinct-vectors")
    bits, tables = table_layout(distinct.count(), min_cosine, miss)
    coded = written_table(distinct.select("id", "weight", "vector", _codes(bits, tables, seed)("vector").alias("codes")),
                          "vector-codes")

    size = F.size("vector").alias("size")
    spread = coded.select("id", size, F.posexplode("codes").alias("table", "code"))
    large = (spread.groupBy("table", "size", "code").count().filter(F.col("count") > BLOCK)
             .select("table", "size", "code", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    placed = (
        coded.select("*", size, F.posexplode("codes").alias("table", "code"))
        .join(large, ["table", "size", "code"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"lo": F.least("own", "other"), "hi": F.greatest("own", "other")})
    )
    id_type = coded.schema["id"].dataType.simpleString()
    found = written_table(
        placed.groupBy("table", "size", "code", "lo", "hi")
        .applyInArrow(_compare(min_cosine), f"id {id_type}, root {id_type}, links long"), "vector-links")
    components = connected_components(found, "id", "root")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = written_table(
        distinct.drop("vector").join(counts, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select("_h1", "_h2", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id")), "vector-classes")
    component = F.coalesce("component_id", "id")
    return rows.drop("vector").join(classes, ["_h1", "_h2"], "left").select(
        "record.*", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
