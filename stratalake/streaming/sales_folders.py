"""Continuous ingestion of raw daily sales folders into silver sales.

Each micro-batch of new raw files is cleaned with the silver rules. Output layout::

    <root>/silver/purchase_date=<d>/ingest_batch=<b>/part-*.parquet
    <root>/rejects/ingest_batch=<b>/part-*.parquet
    <root>/folders/ingest_batch=<b>/part-*.parquet  raw folders taken by batch b
    <root>/commits/version=<b>/                      batch b is complete

A batch writes only its own ``ingest_batch`` partitions (dynamic overwrite), so a
replayed batch replaces exactly what its failed attempt may have left. A daily folder is
taken once and as a whole, by the batch that sees its first file; it must be complete when
it arrives. Files that turn up in it later, under whatever names, are a repeated delivery
and change nothing. Readers see committed batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.plans.retail import (BRONZE_SALES_COLUMNS, SILVER_SALES_COLUMNS, csv_text_options,
                                     tag_sales)

RAW_SCHEMA = "CustomerId string, PurchaseDate string, Product string, Price string, folder_date string"


def read_sales_folder_stream(spark: SparkSession, raw_root: str,
                             max_files_per_trigger: int | None = None,
                             null_value: str | None = None) -> DataFrame:
    """A file stream over ``<raw_root>/folder_date=<d>/*.csv`` (headed CSV, all text)."""
    reader = spark.readStream.schema(RAW_SCHEMA).options(**csv_text_options(null_value))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(raw_root).select("folder_date", *BRONZE_SALES_COLUMNS)


class SalesFolderSink:
    """Takes the daily folders of ``raw_root`` that micro-batches announce into the silver and
    rejects folders under ``root``."""

    def __init__(self, spark: SparkSession, raw_root: str, root: str, null_value: str | None = None):
        self.spark = spark
        self.raw_root = raw_root
        self.root = root.rstrip("/")
        self.null_value = null_value

    def _committed(self) -> DataFrame | None:
        from pyspark.errors import AnalysisException
        try:
            return self.spark.read.schema("batch bigint, version bigint").json(f"{self.root}/commits")
        except AnalysisException:
            return None

    def _new_folders(self, rows: DataFrame, batch_id: int) -> list[str | None]:
        """The daily folders of ``rows`` that no earlier batch has taken."""
        seen = rows.select("folder_date").distinct()
        commits = self._committed()
        if commits is not None:
            done = commits.where(F.col("version") < batch_id).select(F.col("version").alias("ingest_batch"))
            taken = self.spark.read.schema("folder_date string, ingest_batch bigint").parquet(
                f"{self.root}/folders").join(done, "ingest_batch", "left_semi")
            seen = seen.join(taken, seen["folder_date"].eqNullSafe(taken["folder_date"]), "left_anti")
        return [r.folder_date for r in seen.collect()]

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        commits = self._committed()
        if commits is not None and commits.where(F.col("version") == batch_id).limit(1).count():
            return
        new = self._new_folders(rows, batch_id)
        wanted = F.col("folder_date").isin([d for d in new if d is not None])
        if None in new:
            wanted = wanted | F.col("folder_date").isNull()
        fresh = (self.spark.read.schema(RAW_SCHEMA).options(**csv_text_options(self.null_value))
                 .csv(self.raw_root).where(wanted).select("folder_date", *BRONZE_SALES_COLUMNS))
        tagged = tag_sales(fresh).withColumn("ingest_batch", F.lit(int(batch_id)).cast("bigint"))
        tagged.persist()
        try:
            silver = tagged.where(F.col("reject_reason").isNull()).select(
                *[F.col(f"_{c}").alias(c) for c in SILVER_SALES_COLUMNS], "ingest_batch")
            (silver.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("purchase_date", "ingest_batch").parquet(f"{self.root}/silver"))
            rejects = tagged.where(F.col("reject_reason").isNotNull()).select(
                "folder_date", *BRONZE_SALES_COLUMNS, F.col("reject_reason").alias("reason"),
                "ingest_batch")
            (rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("ingest_batch").parquet(f"{self.root}/rejects"))
            (self.spark.createDataFrame([(d, int(batch_id)) for d in new],
                                        "folder_date string, ingest_batch bigint")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("ingest_batch").parquet(f"{self.root}/folders"))
        finally:
            tagged.unpersist()
        marker = self.spark.range(1).select(F.lit(int(batch_id)).cast("bigint").alias("batch"))
        marker.write.mode("overwrite").json(f"{self.root}/commits/version={int(batch_id):020d}")

    def _visible(self, name: str, schema: str) -> DataFrame:
        commits = self._committed()
        df = self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        if commits is None:
            return df.limit(0)
        done = commits.select(F.col("version").alias("ingest_batch"))
        return df.join(done, "ingest_batch", "left_semi")

    def silver(self) -> DataFrame:
        schema = ("client_id bigint, product_name string, price decimal(18,2), purchase_date date, "
                  "ingest_batch bigint")
        return self._visible("silver", schema).select(*SILVER_SALES_COLUMNS)

    def rejects(self) -> DataFrame:
        schema = ("folder_date string, CustomerId string, PurchaseDate string, Product string, "
                  "Price string, reason string, ingest_batch bigint")
        return self._visible("rejects", schema).select("folder_date", *BRONZE_SALES_COLUMNS, "reason")


def run_sales_folder_stream(spark: SparkSession, raw_root: str, root: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            null_value: str | None = None) -> SalesFolderSink:
    """Process every raw folder present (available-now trigger) and stop; restarting
    with the same checkpoint resumes after the last committed batch."""
    sink = SalesFolderSink(spark, raw_root, root, null_value)
    q = (read_sales_folder_stream(spark, raw_root, max_files_per_trigger, null_value).writeStream
         .foreachBatch(lambda df, bid: sink.apply_batch(df, bid))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return sink
