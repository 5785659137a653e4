"""Order-dependent operators that never hold a whole group in one task.

``lag`` over ``Window.partitionBy(key)`` puts every row of a key in one task;
with one person holding a third of all fixes, or with no key at all (one
time-ordered chain over everybody), that task would receive an unbounded
share of the data.  The operators here split each key's timeline into fixed
time buckets and work in three bounded steps:

1. window functions inside each ``(key, bucket)`` group,
2. one summary row per ``(key, bucket)`` (e.g. its last row in order), and a
   window over those summaries per key, which is as long as the key's time
   span divided by the bucket width, not as long as its row count,
3. an equi-join of the summaries back onto the first rows of each bucket.

The results equal a single global window over the key.  The summaries are
merge-joined, since both sides are sorted already and a broadcast would gather
them on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracecarbon.functions.parsing import ntz_seconds

_BUCKET = "_tc_bucket"


def time_bucket(ts_col: Column | str, bucket_seconds: int) -> Column:
    """Integer bucket index of a TIMESTAMP_NTZ column (zone-free)."""
    return F.floor(ntz_seconds(ts_col) / F.lit(int(bucket_seconds))).cast("long")


def spread_rows(df: DataFrame, *keys: str, rows_per_task: int = 500_000) -> DataFrame:
    """Deal rows by ``keys`` to as many tasks as keep each at about ``rows_per_task`` rows.

    Grouping or joining by these keys afterwards needs memory for one such
    share, however large the table.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))
    return df.repartition(tasks, *keys)


def with_predecessor(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    tie_cols: Sequence[str],
    carry_cols: Sequence[str],
    prefix: str = "prev_",
    bucket_seconds: int = 3600,
    next_prefix: str | None = None,
) -> DataFrame:
    """Add ``<prefix><c>`` for each ``carry_cols`` column: its value on the
    preceding row within ``keys`` ordered by ``(ts_col, *tie_cols)``.

    The first row of each key gets NULLs.  With ``next_prefix``, the values of
    the following row are added under that prefix too.  ``keys`` may be empty, giving one
    global chain; its rows are still spread over ``(bucket)`` groups, and only
    the per-bucket summary (one row per non-empty bucket) is ordered in a
    single window.  Rows equal in every order column must carry equal
    ``carry_cols`` values for the result to be deterministic.

    The input is shuffled once, on ``(keys, bucket)``: one window gives each
    row its in-bucket predecessor and marks the bucket's first and last rows;
    the last rows (one per bucket) are ordered per key to find each bucket's
    carry-in, which joins back on the same partitioning.  Rows with a NULL
    key or time are excluded; stating that up front keeps both branches of
    the plan identical, so the shuffle is computed once and reused.  Pass only
    the columns that are needed later, or the branches may differ.
    """
    keys = list(keys)
    order = [ts_col, *tie_cols]
    present = F.col(ts_col).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    bucketed = df.filter(present).withColumn(_BUCKET, time_bucket(ts_col, bucket_seconds)).filter(
        F.col(_BUCKET).isNotNull())

    in_bucket = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    # Rows at the edge of a bucket have their neighbour at the other edge of the next non-empty one.
    sides = {prefix: (F.lag, "_tc_first", "_tc_last")}
    if next_prefix is not None:
        sides[next_prefix] = (F.lead, "_tc_last", "_tc_first")
    local = bucketed.withColumns(
        {
            "_tc_first": F.lag(F.lit(1)).over(in_bucket).isNull(),
            "_tc_last": F.lead(F.lit(1)).over(in_bucket).isNull(),
            **{f"_tc_{side}{c}": step(c).over(in_bucket) for side, (step, _, _) in sides.items() for c in carry_cols},
        }
    )
    across = Window.partitionBy(*keys).orderBy(_BUCKET) if keys else Window.orderBy(_BUCKET)
    out = local
    for side, (step, edge, other_edge) in sides.items():
        # The struct takes all columns along, so that all branches read the same shuffle.
        ends = local.filter(F.col(other_edge)).select(
            *keys, _BUCKET, F.struct(*[F.col(c).alias(f"_v_{c}") for c in df.columns]).alias("_tc_row"))
        carry = ends.select(*keys, _BUCKET, step("_tc_row").over(across).alias("_tc_carry"))
        out = out.join(carry.hint("merge"), [*keys, _BUCKET], "left").withColumns(
            {f"{side}{c}": F.when(F.col(edge), F.col(f"_tc_carry._v_{c}")).otherwise(F.col(f"_tc_{side}{c}")) for c in carry_cols}
        ).drop("_tc_carry", *[f"_tc_{side}{c}" for c in carry_cols])
    return out.drop(_BUCKET, "_tc_first", "_tc_last")


def with_last_marker(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    tie_cols: Sequence[str],
    marker_col: str,
    value_cols: Sequence[str],
    prefix: str = "cur_",
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Forward-fill: for every row, the ``value_cols`` of the latest row at or
    before it (in ``(ts_col, *tie_cols)`` order within ``keys``) whose boolean
    ``marker_col`` is true.  NULL before the first marked row.

    Used to label each row with the start of the segment it belongs to
    without a per-key window over all rows.
    """
    keys = list(keys)
    order = [ts_col, *tie_cols]
    bucketed = df.withColumn(_BUCKET, time_bucket(ts_col, bucket_seconds))
    marked = F.when(
        F.col(marker_col),
        F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in value_cols]),
    )
    running = Window.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = bucketed.withColumn("_tc_local", F.max(marked).over(running))

    last = bucketed.groupBy(*keys, _BUCKET).agg(F.max(marked).alias("_tc_mark"))
    across = (Window.partitionBy(*keys).orderBy(_BUCKET) if keys else Window.orderBy(_BUCKET)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = last.select(*keys, _BUCKET, F.max("_tc_mark").over(across).alias("_tc_carry"))

    joined = local.join(carry.hint("merge"), [*keys, _BUCKET], "left")
    chosen = F.coalesce(F.col("_tc_local"), F.col("_tc_carry"))
    out = joined.withColumn("_tc_chosen", chosen).withColumns(
        {f"{prefix}{c}": F.col(f"_tc_chosen._v_{c}") for c in value_cols}
    )
    return out.drop(_BUCKET, "_tc_local", "_tc_carry", "_tc_chosen")
