"""Reproducible sampling and splitting.

A row's draw is a hash of the seed and a stable row identity, mapped to [0, 1). Unlike
``rand()``, which depends on how rows happen to be split into partitions, the same seed
and input rows give the same sample on any cluster size and after any re-plan. Each row
is decided independently, so identical copies of a row (with distinct identities) are
kept or dropped independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT = float(1 << 53)


def unit_draw(seed: int, *identity) -> Column:
    """Uniform draw in [0, 1) from the seed and the identity columns."""
    cols = [F.col(c) if isinstance(c, str) else c for c in identity]
    return F.pmod(F.xxhash64(F.lit(int(seed)), *cols), F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def number_repeats(df: DataFrame, name: str = "_repeat", block: int = 100_000) -> DataFrame:
    """``df`` with a number 1, 2, ... among the rows that are equal in all columns. Together with
    its fields that identifies a row, however the rows are stored. Equal rows are counted, which
    combines on the map side, and then spelled out again in blocks."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    blocks = counted.withColumn("_first", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"), F.lit(block).cast("long"))))
    return blocks.select(*columns, F.explode(F.sequence("_first", F.least("_n", F.col("_first") + (block - 1)))).alias(name))


def sample_fraction(df: DataFrame, fraction: float, seed: int, identity) -> DataFrame:
    """Bernoulli sample: each row kept with probability ``fraction``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    ids = [identity] if isinstance(identity, (str, Column)) else list(identity)
    return df.where(unit_draw(seed, *ids) < F.lit(fraction))


def sample_stratified(df: DataFrame, column: str, fractions: dict, seed: int,
                      identity) -> DataFrame:
    """Keep each row of a listed stratum with its stratum's fraction; rows of unlisted
    strata never appear."""
    ids = [identity] if isinstance(identity, (str, Column)) else list(identity)
    rate = None
    for value, f in fractions.items():
        cond = F.col(column) == F.lit(value)
        rate = F.when(cond, F.lit(float(f))) if rate is None else rate.when(cond, F.lit(float(f)))
    if rate is None:
        return df.limit(0)
    return df.where(rate.isNotNull() & (unit_draw(seed, *ids) < rate))


def random_split_label(weights, seed: int, identity, labels=("train", "test")) -> Column:
    """Label each row with the part it falls in, parts sized by normalised ``weights``."""
    total = float(sum(weights))
    ids = [identity] if isinstance(identity, (str, Column)) else list(identity)
    u = unit_draw(seed, *ids)
    expr, edge = None, 0.0
    for w, label in zip(weights[:-1], labels[:-1]):
        edge += w / total
        expr = F.when(u < edge, label) if expr is None else expr.when(u < edge, label)
    return F.lit(labels[-1]) if expr is None else expr.otherwise(labels[-1])
