"""Layered lake folders and sharded catalog tables.

* :func:`read_layer` reads one dataset folder of a layer as a table: date partitions are
  discovered from ``name=value`` folders, columns added in later partitions are merged
  (missing values are NULL), and folders starting with '_' or '.' (staging, markers)
  are ignored.
* :func:`union_by_pattern` finds tables by a case-insensitive LIKE pattern and unions
  them by column name with a source tag.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stratalake.operators.relational import union_relations


def read_layer(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.option("mergeSchema", True)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(root)


def like_to_regex(pattern: str) -> str:
    """SQL LIKE pattern ('%' any run, '_' one character) as an anchored regex."""
    out = []
    for ch in pattern:
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return "^" + "".join(out) + "$"


def tables_by_pattern(spark: SparkSession, table_pattern: str, database: str | None = None,
                      exclude: str | None = None) -> list[str]:
    """Names of catalog tables and views matching ``table_pattern`` (case-insensitive
    LIKE), minus those matching ``exclude``, sorted."""
    want = re.compile(like_to_regex(table_pattern), re.IGNORECASE)
    drop = re.compile(like_to_regex(exclude), re.IGNORECASE) if exclude else None
    names = [t.name for t in spark.catalog.listTables(database) if want.match(t.name)]
    return sorted(n for n in names if not (drop and drop.match(n)))


def union_by_pattern(spark: SparkSession, table_pattern: str, database: str | None = None,
                     exclude: str | None = None, source_column_name: str = "source_table",
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Union all matching tables by column name, tagging each row with its table."""
    names = tables_by_pattern(spark, table_pattern, database, exclude)
    if not names:
        raise ValueError(f"no table matches {table_pattern!r}")
    prefix = f"{database}." if database else ""
    frames = [spark.table(f"{prefix}{n}") for n in names]
    return union_relations(frames, names, source_column_name, include=columns)
