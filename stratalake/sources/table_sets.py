"""Sets of tables that belong together, such as a star schema, replaced as one.

A publication writes all tables to a folder of its own and then a marker::

    <root>/runs/<number>/<table>/part-*.parquet
    <root>/published/run=<number>/part-*.json

Readers follow the newest marker, so they see all tables of one publication or of the one before."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TableSet:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def newest(self) -> int | None:
        try:
            return self.spark.read.schema("number bigint").json(f"{self.root}/published").agg(F.max("number")).first()[0]
        except AnalysisException:
            return None

    def publish(self, tables: dict[str, DataFrame]) -> None:
        """Replace all tables of the set by ``tables``."""
        newest = self.newest()
        number = 0 if newest is None else newest + 1
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{self.root}/runs/{number}/{name}")
        self.spark.createDataFrame([(number,)], "number bigint").coalesce(1).write.mode("overwrite").json(
            f"{self.root}/published/run={number}")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/runs/{self.newest()}/{name}")
