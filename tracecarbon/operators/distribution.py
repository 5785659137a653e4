"""Exact rank statistics without a single-task global sort, and sketches.

Deciles, the Gini coefficient and top shares depend only on the sorted list
of values.  :func:`value_cdf` reduces the input to its distinct values with
their multiplicity and the number of values below each (its cumulative
count), using a range partitioning of the distinct values and per-partition
prefix sums, so no task ever orders the whole table.  Every statistic is then
an exact aggregate over that table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_cdf(df: DataFrame, value_col: str, partitions: int | None = None) -> DataFrame:
    """Distinct values of ``value_col`` with ``c`` (multiplicity), ``below``
    (values strictly smaller) and ``n_total`` (all values), NULLs excluded.

    Steps: one aggregate to distinct values, a range repartition of that
    (much smaller) table, checkpointed with its partition numbers, per-partition totals (one row per partition) whose
    running sums give each partition's offset, and a running sum inside each
    partition.
    """
    distinct = df.filter(F.col(value_col).isNotNull()).groupBy(value_col).agg(F.count(F.lit(1)).alias("c"))
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Two branches read this table below.  Range bounds are sampled anew in
    # every run of a plan, so each value's partition is fixed by a checkpoint.
    ranged = distinct.repartitionByRange(max(1, n), value_col).withColumn("_part", F.spark_partition_id()).checkpoint()
    part_totals = ranged.groupBy("_part").agg(F.sum("c").alias("_pc"))
    offsets = part_totals.select(
        "_part",
        F.coalesce(F.sum("_pc").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.sum("_pc").over(Window.partitionBy()).alias("n_total"),
    )
    within = ranged.withColumn(
        "_within",
        F.coalesce(F.sum("c").over(Window.partitionBy("_part").orderBy(value_col)
                                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    joined = within.join(F.broadcast(offsets), "_part")
    return joined.select(value_col, "c", (F.col("_offset") + F.col("_within")).alias("below"), "n_total")


def equal_count_groups(df: DataFrame, value_col: str, groups: int = 10, label: str | None = None) -> DataFrame:
    """Split the sorted values into ``groups`` consecutive equal-count groups.

    The first ``N mod groups`` groups hold one value more.  Returns one row
    per non-empty group: ``decile``, ``n_persons`` and ``min_<label>``,
    ``max_<label>``, ``sum_<label>`` (``label`` defaults to ``value_col``).
    """
    label = label or value_col
    cdf = value_cdf(df, value_col)
    n = F.col("n_total")
    q = F.floor(n / groups)
    r = n - q * groups

    def start(d: Column) -> Column:  # first 0-based position of group d (1-based)
        return (d - 1) * q + F.least(d - 1, r)

    def group_of(pos: Column) -> Column:
        big = r * (q + 1)
        return F.when(pos < big, F.floor(pos / (q + 1)) + 1).otherwise(
            r + F.floor((pos - big) / F.greatest(q, F.lit(1))) + 1)

    lo, hi = group_of(F.col("below")), group_of(F.col("below") + F.col("c") - 1)
    per_group = cdf.select(value_col, "c", "below", "n_total",
                           F.explode(F.sequence(lo.cast("int"), hi.cast("int"))).alias("decile"))
    d = F.col("decile")
    overlap = (F.least(start(d + 1), F.col("below") + F.col("c")) - F.greatest(start(d), F.col("below")))
    parts = per_group.withColumn("_k", overlap).filter(F.col("_k") > 0)
    return parts.groupBy("decile").agg(
        F.sum("_k").cast("long").alias("n_persons"),
        F.min(value_col).alias(f"min_{label}"),
        F.max(value_col).alias(f"max_{label}"),
        F.sum(F.col(value_col) * F.col("_k")).alias(f"sum_{label}"),
    )


def inequality(df: DataFrame, value_col: str, top_fraction: float = 0.1) -> DataFrame:
    """Gini coefficient and the share of the top ``top_fraction`` of values.

    With sorted values, ``Σ_ij |x_i - x_j| = 2 Σ_k (2k - N - 1) x_(k)``; a
    distinct value at 1-based positions ``below+1 .. below+c`` contributes
    ``x · c · (2·below + c − N)`` to half of it, so both statistics are plain
    sums over :func:`value_cdf`.
    """
    cdf = value_cdf(df, value_col)
    x, c, below, n = F.col(value_col), F.col("c"), F.col("below"), F.col("n_total")
    n_top = F.ceil(n * top_fraction)
    top_from = n - n_top
    in_top = F.greatest(F.lit(0), below + c - F.greatest(below, top_from))
    g = cdf.agg(
        F.max("n_total").alias("_n"),
        F.sum(x * c).alias("_t"),
        F.sum(x * c * (below * 2 + c - n)).alias("_g"),
        F.sum(x * in_top).alias("_top"),
        F.max(n_top).alias("_ntop"),
    )
    total = F.col("_t")
    return g.select(
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_persons"),
        F.when(total != 0, F.col("_g") / (F.col("_n") * total)).alias("gini"),
        F.coalesce(F.col("_ntop"), F.lit(0)).cast("long").alias("n_top"),
        F.when(total != 0, F.col("_top") / total).alias("top_share"),
    )


def approx_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, probs: Sequence[float], names: Sequence[str],
    count_name: str, accuracy: int = 10000,
) -> DataFrame:
    """Exact group counts and approximate quantiles (rank error ≤ n / accuracy)
    from Spark's mergeable quantile summaries, one pass with partial aggregation."""
    g = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(value_col, list(probs), accuracy).alias("_q"),
    )
    return g.select(*by, count_name, *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
