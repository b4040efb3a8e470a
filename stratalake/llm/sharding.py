"""Shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash within their source and ranked there; a row's fractional
rank (rank over source size) says how far through its source it stands. Sorting all rows by
that fraction interleaves the sources in proportion, so any contiguous cut is a stratified
sample of the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm.common import read_corpus, saved
from stratalake.operators.ordering import global_index


def interleaved_shards(rows: DataFrame, stratum: str, keys: list[str], n_shards: int,
                       seed: int = 0, rows_per_task: int = 500_000) -> DataFrame:
    """``rows`` with ``shard`` (0 to n_shards - 1) and ``slot`` (0, 1, ... within the shard).

    Shard sizes differ by one row at most, and each shard holds each stratum's share to
    within a row or two. ``keys`` identify a row; rows equal in all of them are
    interchangeable. A null stratum is one of its own. Both sorts are range-partitioned with
    a tie-break, so a stratum with most of the rows is spread over many tasks."""
    spread = F.xxhash64(F.lit(seed), *keys)
    stored = saved(rows.withColumn("_spread", spread), "shard-rows")
    n = stored.count()
    within = global_index(stored, [F.col(stratum), F.col("_spread"), *map(F.col, keys)], "_at",
                          rows_per_task, n_rows=n)
    strata = within.groupBy(F.col(stratum).alias("_stratum")).agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_size"))
    ranked = within.join(strata, F.col(stratum).eqNullSafe(F.col("_stratum"))).withColumn(
        "_fraction", (F.col("_at") - F.col("_first") + 0.5) / F.col("_size"))
    mixed = global_index(ranked, [F.col("_fraction"), F.col("_spread"), *map(F.col, keys)], "_place",
                         rows_per_task, n_rows=n)
    # Shard s starts at place ceil(s * n / n_shards).
    shard = F.expr(f"_place * {n_shards} div {max(n, 1)}")
    start = F.expr(f"(({n} * _shard) + {n_shards - 1}) div {n_shards}")
    return mixed.withColumn("_shard", shard).select(
        *rows.columns, F.col("_shard").cast("int").alias("shard"), (F.col("_place") - start).alias("slot"))


def document_shards_from_folder(spark: SparkSession, folder: str, n_shards: int = 40) -> DataFrame:
    """All documents dealt into shards of equal row counts and equal source mixture."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_corpus(spark, folder).select(
        F.col("doc_id").cast("long"), "source", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return interleaved_shards(rows, "source", ["doc_id", "text_crc32"], n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
