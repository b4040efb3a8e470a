"""Reshaping: pivot with explicit values, unpivot, number series and calendar spines."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _names(cols) -> list[str]:
    return [] if cols is None else ([cols] if isinstance(cols, str) else list(cols))


def pivot(df: DataFrame, keys, column: str, values: Sequence, agg: str = "sum",
          cmp: str = "=", then_value=1, else_value=0, prefix: str = "", suffix: str = "",
          quote_identifiers: bool = False) -> DataFrame:
    """One output column per value: ``agg(case when column <cmp> value then then_value
    else else_value end)`` per group of ``keys``. A single aggregate pass."""
    ops = {"=": lambda a, b: a == b, "!=": lambda a, b: a != b, "<>": lambda a, b: a != b,
           ">": lambda a, b: a > b, ">=": lambda a, b: a >= b, "<": lambda a, b: a < b,
           "<=": lambda a, b: a <= b}
    fn = getattr(F, agg)
    cols = []
    for v in values:
        cond = ops[cmp](F.col(column), F.lit(v))
        expr = F.when(cond, F.lit(then_value)).otherwise(F.lit(else_value))
        name = f"{prefix}{v}{suffix}" if quote_identifiers else f"{prefix}{_slug(str(v))}{suffix}"
        cols.append(fn(expr).alias(name))
    keys = _names(keys)
    return (df.groupBy(*keys) if keys else df).agg(*cols)


def _slug(text: str) -> str:
    """Column-name form of a value: lower case, spaces and dashes as '_', other symbols
    dropped, '_' before a leading digit."""
    s = re.sub(r"[ \-]+", "_", text.lower())
    s = re.sub(r"[^a-z0-9_]", "", s)
    return f"_{s}" if s[:1].isdigit() else s


def unpivot(df: DataFrame, exclude: Sequence[str], remove: Sequence[str] = (),
            field_name: str = "field_name", value_name: str = "value",
            cast_to: str = "string") -> DataFrame:
    """One row per input row and value column: ``exclude`` columns are kept as ids,
    ``remove`` columns are dropped, every other column becomes a (name, value) pair with
    the value cast to ``cast_to``. NULL values are kept. One scan (Expand)."""
    ids = list(exclude)
    value_cols = [c for c in df.columns if c not in ids and c not in set(remove)]
    casted = df.select(*ids, *[F.col(c).cast(cast_to).alias(c) for c in value_cols])
    return casted.unpivot(ids, value_cols, field_name, value_name)


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """1..upper_bound in ``generated_number``."""
    if upper_bound <= 0:
        raise ValueError("upper_bound must be positive")
    return spark.range(1, upper_bound + 1).withColumnRenamed("id", "generated_number")


def date_spine(spark: SparkSession, datepart: str, start_date: str, end_date: str,
               name: str | None = None) -> DataFrame:
    """Calendar of ``datepart`` steps from ``start_date`` (included) to ``end_date``
    (excluded), in column ``date_<datepart>`` unless ``name`` is given."""
    start = dt.date.fromisoformat(start_date)
    end = dt.date.fromisoformat(end_date)
    col = name or f"date_{datepart}"
    if datepart == "day":
        n = (end - start).days
        return spark.range(0, max(n, 0)).select(
            F.date_add(F.lit(start), F.col("id").cast("int")).alias(col))
    steps = F.timestamp_diff(datepart.upper(), F.lit(start).cast("timestamp_ntz"),
                            F.lit(end).cast("timestamp_ntz"))
    n = spark.range(1).select(steps.alias("n")).first()["n"]
    # A last, incomplete step still starts before the end.
    return spark.range(0, max(int(n) + 1, 0)).select(
        F.timestamp_add(datepart.upper(), F.col("id"), F.lit(start).cast("timestamp_ntz")).alias(col)).where(
        F.col(col) < F.lit(end).cast("timestamp_ntz"))
