"""Import of CSV exports that come without types: the types are found from all values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.sources.table_sets import TableSet

# The types that a column can have, narrowest first, with the text that Spark casts to them.
SHAPES = {
    "bigint": r"\A[+-]?[0-9]+\z",
    "double": r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z|\A(NaN|[+-]?Inf(inity)?)\z",
    "timestamp": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\z",
}
STORED_AS = {"timestamp": "timestamp_ntz"}


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export with a header, every field as written and empty ones NULL. Fields in quotes may
    hold line breaks, so a file is read by one task; an export of many files is shared by many."""
    rows = spark.read.options(header=True, multiLine=True, escape='"', enforceSchema=False).csv(path)
    return rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns])


def _fits(value: Column, kind: str) -> Column:
    readable = value.rlike(SHAPES[kind]) & value.try_cast(STORED_AS.get(kind, kind)).isNotNull()
    return F.when(value.isNotNull(), readable)


def column_profile(rows: DataFrame) -> DataFrame:
    """For each column of text ``rows``: its name, ``column_type`` (the first of bigint, double and
    timestamp that fits every value, else string), ``row_count``, ``filled`` and ``distinct_values``.

    Values are counted first, so that each different one is looked at once."""
    names = rows.columns
    cells = rows.select(F.posexplode(F.array(*[F.col(f"`{c}`") for c in names])).alias("_place", "value"))
    found = cells.groupBy("_place", "value").agg(F.count(F.lit(1)).alias("_n")).groupBy("_place").agg(
        F.sum("_n").alias("row_count"), F.sum(F.when(F.col("value").isNotNull(), F.col("_n"))).alias("filled"),
        F.count("value").alias("distinct_values"), *[F.bool_and(_fits(F.col("value"), kind)).alias(kind) for kind in SHAPES])
    columns = rows.sparkSession.createDataFrame(list(enumerate(names)), "_place int, column_name string")
    kind = reduce(lambda wider, k: F.when(F.col(k), k).otherwise(wider), reversed(SHAPES), F.lit("string"))
    return columns.join(found, "_place", "left").select(
        "column_name", kind.alias("column_type"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "filled", "distinct_values")])


def import_csv_exports(spark: SparkSession, exports: dict[str, str], root: str) -> tuple[TableSet, DataFrame]:
    """Save each export (table name to path) as a typed table of the set under ``root``, all of them
    replaced together, and report what each column holds, one row per table and column."""
    tables, reports = {}, []
    for name, path in exports.items():
        rows = read_csv_text(spark, path)
        profile = column_profile(rows).collect()  # a row per column
        kinds = {r["column_name"]: STORED_AS.get(r["column_type"], r["column_type"]) for r in profile}
        tables[name] = rows.select(*[F.col(f"`{c}`").cast(kinds[c]).alias(c) for c in rows.columns])
        reports += [(name, *r) for r in profile]
    saved = TableSet(spark, root)
    saved.publish(tables)
    return saved, spark.createDataFrame(
        reports, "table_name string, column_name string, column_type string, row_count bigint, filled bigint, distinct_values bigint")
