"""Aggregates and statistics: quantiles, correlation, summaries, frequencies, rollups.

All of them are grouped aggregates with partial (map-side) aggregation; none gathers a
group's rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalake.operators.ordering import running_total
from stratalake.operators.relational import ranked_top_k


def _names(cols) -> list[str]:
    return [] if cols is None else ([cols] if isinstance(cols, str) else list(cols))


def quantiles_approx(df: DataFrame, column: str, probs: Sequence[float], names: Sequence[str],
                     keys=None, rel_err: float = 0.01) -> DataFrame:
    """Approximate quantiles: each result is a value of the group whose rank is within
    ``rel_err * n`` of the exact rank (no interpolation). One sketch per group, kept a
    hundred times finer than asked for, since merged sketches add up their errors."""
    accuracy = max(1, int(round(100.0 / rel_err)))
    q = F.percentile_approx(column, list(probs), accuracy)
    keys = _names(keys)
    agg = (df.groupBy(*keys) if keys else df).agg(q.alias("_q"))
    return agg.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def quantiles_exact(df: DataFrame, column: str, probs: Sequence[float], names: Sequence[str],
                    keys=None, rows_per_partition: int = 2_000_000) -> DataFrame:
    """Exact continuous percentiles with linear interpolation between closest ranks.

    Equal values are counted, the counts are added up in order of value, and each percentile is
    read off the two values around its position. No task holds all values of a group."""
    keys = _names(keys)
    value = F.col(column).cast("double")
    counts = df.groupBy(*keys, value.alias("_v")).agg(F.count(value).alias("_n"))
    placed = running_total(counts, [*keys, "_v"], "_n", "_upto", rows_per_partition)
    groups = placed.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(
        F.min(F.col("_upto") - F.col("_n")).alias("_start"), F.sum("_n").alias("_size"))
    same_group = F.lit(True)
    for i, k in enumerate(keys):
        same_group = same_group & placed[k].eqNullSafe(groups[f"_k{i}"])
    found = placed.join(groups if keys else F.broadcast(groups), same_group)
    last = F.col("_upto") - F.col("_start") - 1
    at = lambda place: F.max(F.when((place <= last) & (place > last - F.col("_n")), F.col("_v")))
    cuts = []
    for i, p in enumerate(probs):
        place = F.lit(float(p)) * (F.col("_size") - 1)
        cuts += [at(F.floor(place)).alias(f"_low{i}"), at(F.ceil(place)).alias(f"_high{i}"),
                 F.max(place - F.floor(place)).alias(f"_part{i}")]
    return found.groupBy(*keys).agg(*cuts).select(*keys, *[
        (F.col(f"_low{i}") * (1 - F.col(f"_part{i}")) + F.col(f"_high{i}") * F.col(f"_part{i}")).alias(n)
        for i, n in enumerate(names)])


def corr_cov(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson correlation and sample covariance over rows where both are non-NULL.

    Both are NULL with fewer than two pairs; the correlation is NULL when either
    deviation is 0 (never a division error)."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = pairs.agg(F.count(F.lit(1)).alias("pair_count"),
                    F.covar_samp(x, y).alias("covar_samp"),
                    F.stddev_samp(x).alias("_sx"), F.stddev_samp(y).alias("_sy"))
    corr = F.when((F.col("_sx") > 0) & (F.col("_sy") > 0),
                  F.col("covar_samp") / (F.col("_sx") * F.col("_sy")))
    return agg.select("pair_count", corr.alias("pearson_corr"),
                      F.when(F.col("pair_count") >= 2, F.col("covar_samp")).alias("covar_samp"))


SUMMARY_ROWS = ("count", "mean", "stddev", "min", "25%", "50%", "75%", "max")


def describe_summary(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """One row per summary (count, mean, stddev, min, 25%, 50%, 75%, max), one double
    column per input column, from a single aggregate pass. Quartiles are approximate
    (rank error at most 1/accuracy of the count); the rest are exact."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).cast("double").alias(f"{c}__count"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__stddev"), F.min(c).cast("double").alias(f"{c}__min"),
                 F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q"),
                 F.max(c).cast("double").alias(f"{c}__max")]
    one = df.agg(*aggs)

    def cell(c, stat):
        if stat in ("25%", "50%", "75%"):
            return F.col(f"{c}__q")[("25%", "50%", "75%").index(stat)].cast("double")
        return F.col(f"{c}__{stat}")

    rows = [F.struct(F.lit(s).alias("summary"), *[cell(c, s).alias(c) for c in cols])
            for s in SUMMARY_ROWS]
    return one.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def column_values(df: DataFrame, column: str, max_records: int, count_name: str = "row_count",
                  rank_name: str = "rank") -> DataFrame:
    """The ``max_records`` most frequent non-NULL values with their counts, ranked; ties
    go to the value first in binary order."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias(count_name))
    top = ranked_top_k(counts, [F.col(count_name).desc(), F.col(column).asc()], max_records,
                       rank_name)
    return top.select(rank_name, column, count_name)


def rollup_totals(df: DataFrame, keys: Sequence[str], aggs, level_name: str = "grouping_level"
                  ) -> DataFrame:
    """Aggregates per key combination plus subtotals and a grand total; ``level_name``
    (the grouping id) tells a NULL key from a subtotal."""
    return df.rollup(*keys).agg(*aggs, F.grouping_id().cast("int").alias(level_name))
