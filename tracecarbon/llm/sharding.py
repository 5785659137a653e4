"""Uniform shuffling of rows into shards of exact size.

How many rows each input block sends to each shard follows a multivariate
hypergeometric law once the block and shard sizes are fixed.  That matrix is
drawn first; then every block permutes its rows locally and deals them out by
its line of the matrix, and every shard permutes what it has received.  The
result is a uniformly random order with shard sizes that differ by at most one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracecarbon.sources.files import written_table

_LIBRARY_LIMIT = 10**9
#: Numbers in the matrix up to which every executor gets all of it; beyond, it is joined by shuffling.
SMALL_MATRIX = 1_000_000


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """Number of good items among ``sample`` drawn without replacement.

    Populations beyond the library's limit are drawn by inversion over twelve
    standard deviations around the mean, outside of which no mass is left in
    double precision.
    """
    if max(good, bad) < _LIBRARY_LIMIT:
        return int(rng.hypergeometric(good, bad, sample)) if sample else 0
    total = good + bad
    share = good / total
    spread = 12 * (sample * share * (1 - share)) ** 0.5 + 12
    low = max(0, sample - bad, int(sample * share - spread))
    high = min(good, sample, int(sample * share + spread) + 1)
    k = np.arange(low, high, dtype=float)
    # Ratio of neighbouring probabilities.
    steps = np.log(good - k) + np.log(sample - k) - np.log(k + 1) - np.log(bad - sample + k + 1)
    weights = np.append(0.0, np.cumsum(steps))
    mass = np.cumsum(np.exp(weights - weights.max()))
    return low + int(np.searchsorted(mass, rng.random() * mass[-1], side="right"))


def communication_matrix(block_sizes: list[int], shard_sizes: list[int], seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; lines and columns add up to the given sizes."""
    rng = np.random.default_rng([seed, len(block_sizes)])
    left, matrix = list(shard_sizes), []
    for size in block_sizes:
        line, others = [], sum(left)
        for s, room in enumerate(left):
            others -= room
            taken = draw_hypergeometric(rng, room, others, size) if others else size
            line.append(taken)
            left[s] -= taken
            size -= taken
        matrix.append(line)
    return matrix


def _shard_of_row(seed: int):
    """Column function: permute each block and deal its rows out by its line of the matrix."""

    @F.arrow_udf("int")
    def deal(row: pa.Array, line: pa.Array) -> pa.Array:
        ids = row.to_numpy(zero_copy_only=False)
        out = np.empty(len(ids), np.int32)
        blocks = ids >> 33
        for block in np.unique(blocks):
            own = np.flatnonzero(blocks == block)
            bounds = np.cumsum(line[int(own[0])].as_py())
            order = np.random.default_rng([seed, 1, int(block)]).permutation(bounds[-1])
            out[own] = np.searchsorted(bounds, order[ids[own] & ((1 << 33) - 1)], side="right")
        return pa.array(out)

    return deal


def shuffle_into_shards(rows: DataFrame, n_shards: int, seed: int = 0, rows_per_cell: int = 5_000) -> DataFrame:
    """Deal all rows uniformly at random into ``n_shards`` shards.

    New columns ``shard`` (0 to ``n_shards - 1``) and ``slot`` (the row's place
    in its shard, from 0 without gaps) replace input columns of these names.
    Shard sizes differ by at most one.  Rows count singly: NULLs and repeated
    rows are dealt like any others; an empty table stays empty.  The same
    stored input with the same ``seed`` gives the same shards.

    The input is written once with a number for every row, so that a task that
    is repeated deals the same rows the same way.  The second permutation runs
    in cells of about ``rows_per_cell`` rows, so no task holds a whole shard.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    spark = rows.sparkSession
    # Input columns stay inside one column, so that their names cannot clash with those used here.
    record = F.struct(*(F.col(f"`{c}`") for c in rows.drop("shard", "slot").columns))
    stored = written_table(rows.select(record.alias("record"), F.monotonically_increasing_id().alias("_row")), "shard-input")
    block = F.shiftright("_row", 33)
    # One line for each input partition.
    sizes = sorted(stored.groupBy(block.alias("block")).count().collect())
    total = sum(n for _, n in sizes)
    shard_sizes = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    matrix = communication_matrix([n for _, n in sizes], shard_sizes, seed)
    lines = spark.createDataFrame([(b, line) for (b, _), line in zip(sizes, matrix)], "_block long, _line array<long>")

    if len(sizes) * n_shards <= SMALL_MATRIX:
        lines = F.broadcast(lines)

    cells = max(1, -(-total // (n_shards * rows_per_cell)))
    mixed = F.xxhash64(F.lit(seed), F.col("_row"))
    dealt = (
        stored.withColumn("_block", block).join(lines, "_block")
        .withColumn("shard", _shard_of_row(seed)("_row", "_line"))
        .withColumns({"_mixed": mixed, "_cell": F.pmod(mixed, F.lit(cells))})
        .drop("_block", "_line")
    )
    earlier = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "_cell").count().select(
        "shard", "_cell", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy(F.xxhash64("_mixed"), "_row"))
    return (
        dealt.join(offsets, ["shard", "_cell"])
        .withColumn("slot", F.col("_offset") + place - 1)
        .select("record.*", "shard", "slot")
    )
