"""Global row positions without funnelling the table through one task.

A window with an ORDER BY but no PARTITION BY (``row_number() OVER (ORDER BY x)``,
``ntile``, a whole-table ``dense_rank``) runs in a single task. Here the rows are instead
range-partitioned on the ordering (plus a unique tie-break, so even a value shared by a
third of the rows is spread over many partitions), sorted inside each partition and
numbered locally; the position is the local number plus the row count of all earlier
partitions. The numbered rows are checkpointed to the shared checkpoint folder so the
local numbers and the per-partition counts come from one and the same partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition record number here


def ensure_checkpoint_dir(df: DataFrame) -> None:
    """Point the SparkContext's checkpoint directory at ``spark.checkpoint.dir`` when the
    context has none yet."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        from stratalake.session import shared_root
        sc.setCheckpointDir(f"{shared_root(df.sparkSession)}/rdd-checkpoints")


def global_index(df: DataFrame, order_by: Sequence[Column], index_name: str = "_index",
                 rows_per_partition: int = 2_000_000,
                 n_rows: int | None = None) -> DataFrame:
    """``df`` with a 0-based bigint ``index_name`` giving each row's position in
    ``order_by``. ``order_by`` must end in a unique tie-break for the index to be
    deterministic."""
    n = df.count() if n_rows is None else n_rows
    parts = max(1, math.ceil(n / max(1, rows_per_partition)))
    # A row id as the last sort key lets the range partitioner split rows that are
    # equal in every ordering key, so even a value shared by a third of the rows is
    # spread over many partitions. Rows equal in all keys are interchangeable.
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    order = [*order_by, F.col("_tie").asc()]
    ranged = keyed.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    mono = F.col("_mono")
    numbered = ranged.drop("_tie").withColumn("_mono", F.monotonically_increasing_id()).select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.shiftright(mono, _LOCAL_BITS).alias("_part"),
        mono.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"))
    ensure_checkpoint_dir(df)
    numbered = numbered.checkpoint(eager=True)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total over it is bounded by the partition count.
    offsets = counts.select("_part", (F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    out = numbered.join(F.broadcast(offsets), "_part")
    return out.withColumn(index_name, F.coalesce("_offset", F.lit(0)) + F.col("_local")).drop(
        "_part", "_local", "_offset")


def running_total(df: DataFrame, order_by: Sequence[str], amount: str, name: str,
                  rows_per_partition: int = 2_000_000) -> DataFrame:
    """``df`` with ``name``: the sum of ``amount`` over all rows up to and including this one in
    the whole-table order of ``order_by``, which must identify a row. A table of more than
    ``rows_per_partition`` rows is summed in ranges, whose totals are then added up."""
    ensure_checkpoint_dir(df)
    df = df.checkpoint(eager=True)
    ranges = math.ceil(df.count() / rows_per_partition)
    if ranges <= 1:
        return df.withColumn(name, F.sum(amount).over(Window.orderBy(*order_by)))
    ranged = df.repartitionByRange(ranges, *order_by).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    before = ranged.groupBy("_range").agg(F.sum(amount).alias("_sum")).select("_range", F.coalesce(F.sum("_sum").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    within = F.sum(amount).over(Window.partitionBy("_range").orderBy(*order_by))
    return ranged.withColumn("_within", within).join(F.broadcast(before), "_range").withColumn(
        name, F.col("_before") + F.col("_within")).drop("_range", "_before", "_within")


def ntile_from_index(index: Column, n: int, k: int) -> Column:
    """NTILE(k) bin (1-based) of 0-based position ``index`` among ``n`` rows: the first
    ``n mod k`` bins hold one row more than the others."""
    q, r = divmod(n, k)
    big = r * (q + 1)
    if q == 0:
        return (index + 1).cast("int")
    return F.when(index < big, F.floor(index / (q + 1)) + 1).otherwise(
        F.floor((index - big) / q) + r + 1).cast("int")


def neighbours(df: DataFrame, order_by: Sequence[Column], value: str,
               prev_name: str | None = "_prev", next_name: str | None = "_next",
               rows_per_partition: int = 2_000_000) -> DataFrame:
    """``df`` with the previous and/or next row's ``value`` in the whole-table order
    ``order_by`` (lag / lead without a partition key), computed without a single-task
    window: rows get global positions, and each row is joined to the row one position
    before or after it on that position (an equi-join on a unique key)."""
    indexed = global_index(df, order_by, "_gpos", rows_per_partition)
    out = indexed
    if prev_name:
        before = indexed.select((F.col("_gpos") + 1).alias("_gpos"), F.col(value).alias(prev_name))
        out = out.join(before, "_gpos", "left")
    if next_name:
        after = indexed.select((F.col("_gpos") - 1).alias("_gpos"), F.col(value).alias(next_name))
        out = out.join(after, "_gpos", "left")
    return out.drop("_gpos")
