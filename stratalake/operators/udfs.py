"""User logic on the vectorised path: Arrow-batched pandas functions for per-row maps
and filters, one-to-many expansion, associative reductions with a map-side combine,
step chains and SQL over named frames."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def map_rows(df: DataFrame, fn: Callable[[pd.Series], pd.Series], column: str, out: str,
             return_type: str) -> DataFrame:
    """``out`` = ``fn`` applied to ``column`` one Arrow batch (a pandas Series) at a time."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(out, udf(F.col(column)))


def filter_rows(df: DataFrame, predicate: Callable[[pd.Series], pd.Series], column: str) -> DataFrame:
    """Rows where the vectorised ``predicate`` on ``column`` is true."""
    udf = F.pandas_udf(predicate, "boolean")
    return df.where(udf(F.col(column)))


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """One input row to any number of output rows: ``fn`` maps each pandas batch to the
    rows it expands into (``mapInPandas``, no shuffle)."""
    def run(batches):
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


def reduce_by_key(df: DataFrame, keys: Sequence[str], value: str, fn: Callable, value_type: str,
                  out: str | None = None) -> DataFrame:
    """Associative reduction of ``value`` per key (or globally with no keys).

    Each Arrow batch is first reduced per key inside its task; only those partial
    results are shuffled, so a key shared by most rows reaches the final step as at most
    one value per batch, never as all of its rows."""
    out = out or value
    keys = list(keys)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields]
                       + [f"`{out}` {value_type}"])

    def partial(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            if keys:
                g = pdf.groupby(keys, dropna=False, sort=False)[value].agg(lambda s: reduce(fn, s))
                yield g.reset_index().rename(columns={value: out})
            else:
                yield pd.DataFrame({out: [reduce(fn, pdf[value])]})

    parts = df.select(*keys, value).mapInPandas(partial, schema)

    # The scalar return hint marks a grouped-aggregate UDF; the value is converted to
    # ``value_type``.
    @F.pandas_udf(value_type)
    def final(s: pd.Series) -> float:
        return reduce(fn, s)

    grouped = parts.groupBy(*keys) if keys else parts
    return grouped.agg(final(F.col(out)).alias(out))


def transform_chain(df: DataFrame, *steps: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply DataFrame -> DataFrame steps in order."""
    return reduce(lambda acc, step: acc.transform(step), steps, df)


def sql_over_frames(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run ``sql`` with each keyword frame visible as a view of that name."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)
