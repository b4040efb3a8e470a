"""Bulk load of delimited text files with an error budget.

Lines are split on the delimiter with every field kept (so field counts are exact): a
line with fewer fields than declared is padded with NULL and loaded, a line with more is
a reject. When rejects exceed ``max_errors`` the load fails before anything is written.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _quote(sep: str) -> str:
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in sep)


def parse_delimited(spark: SparkSession, path: str, columns: Sequence[str], sep: str = "|",
                    skip_header: bool = True) -> DataFrame:
    """Every data line with its field count and fields (empty field as NULL); the
    header line (the column names joined by ``sep``) and blank lines are dropped."""
    lines = spark.read.text(path)
    lines = lines.where(F.col("value") != F.lit(""))
    if skip_header:
        lines = lines.where(F.col("value") != F.lit(sep.join(columns)))
    parts = F.split(F.col("value"), _quote(sep), -1)
    fields = [F.nullif(F.try_element_at(parts, F.lit(i + 1)), F.lit("")).alias(c)
              for i, c in enumerate(columns)]
    return lines.select(F.col("value").alias("raw_line"), F.size(parts).alias("field_count"),
                        *fields)


def load_delimited(spark: SparkSession, path: str, columns: Sequence[str], target: str,
                   rejects_path: str, sep: str = "|", max_errors: int = 100,
                   skip_header: bool = True) -> DataFrame:
    """Append the well-formed and short lines to ``target`` and the over-long lines to
    ``rejects_path``; raise (writing nothing) when rejects exceed ``max_errors``.
    Returns the rows loaded by this call."""
    parsed = parse_delimited(spark, path, columns, sep, skip_header)
    too_long = F.col("field_count") > len(columns)
    rejects = parsed.where(too_long).select("raw_line", "field_count")
    n_rejects = rejects.count()
    if n_rejects > max_errors:
        raise ValueError(f"{n_rejects} rejected lines exceed the error budget of {max_errors}")
    loaded = parsed.where(~too_long).select(*columns)
    batch = F.lit(uuid.uuid4().hex)
    loaded.withColumn("_load_id", batch).write.mode("append").parquet(target)
    rejects.withColumn("_load_id", batch).write.mode("append").parquet(rejects_path)
    return (spark.read.parquet(target).where(F.col("_load_id") == batch).select(*columns))
