"""History of a keyed table that arrives as full snapshots.

For every key and unbroken run of snapshots in which its record stays the same, the history holds
one row with ``valid_from`` (date of the run's first snapshot) and ``valid_to`` (date of the first
snapshot after it, NULL for the current record). Rows that a snapshot closes are written once, beside
the current ones, so what a new snapshot costs does not grow with the age of the history::

    <root>/closed/snapshot=<date>/   rows closed by that snapshot
    <root>/current/                  versioned table of the current rows; its version is the date
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratalake.streaming.versioned import VersionedTable


class SnapshotHistory:
    """The history under ``root`` of records with ``keys`` and ``fields``."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], fields: Sequence[str]) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.keys, self.fields = list(keys), list(fields)
        self.current = VersionedTable(spark, f"{self.root}/current", self.keys)

    def _schema(self, rows: DataFrame) -> str:
        types = ", ".join(f"`{n}` {rows.schema[n].dataType.simpleString()}" for n in [*self.keys, *self.fields])
        return f"{types}, valid_from date, valid_to date"

    def _store(self, closed: DataFrame, current: DataFrame, newest: dt.date) -> None:
        closed.write.mode("overwrite").parquet(f"{self.root}/closed/snapshot={newest.isoformat()}")
        self.current.commit(current, newest.toordinal())

    def load(self, rows: DataFrame, dates: DataFrame) -> None:
        """Build the history from many snapshots at once: ``rows`` holds one row per key and
        ``snapshot`` date, ``dates`` every snapshot's date, those without a row included."""
        # One row per snapshot, so this window stays small.
        order = Window.orderBy("snapshot")
        numbered = dates.select("snapshot").distinct().select(
            "snapshot", F.row_number().over(order).alias("_n"), F.lead("snapshot").over(order).alias("_next"))
        newest = numbered.agg(F.max("snapshot")).first()[0]
        if newest is None:
            return
        record = F.struct(*self.fields)
        by_key = Window.partitionBy(*self.keys).orderBy("_n")
        goes_on = (F.lag("_n").over(by_key) == F.col("_n") - 1) & F.lag(record).over(by_key).eqNullSafe(record)
        runs = rows.join(F.broadcast(numbered), "snapshot").withColumn(
            "_starts", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_starts").over(by_key))
        history = runs.groupBy(*self.keys, "_run").agg(
            *[F.any_value(f).alias(f) for f in self.fields], F.min("snapshot").alias("valid_from"),
            F.max_by("_next", "_n").alias("valid_to")).drop("_run")
        # Kept on disk, as both parts are written from it.
        history = history.persist(StorageLevel.DISK_ONLY)
        try:
            self._store(history.where("valid_to IS NOT NULL"), history.where("valid_to IS NULL"), newest)
        finally:
            history.unpersist()

    def add(self, rows: DataFrame, date: dt.date) -> bool:
        """Add the snapshot of ``date``, one row per key. Returns False and changes nothing if it is
        the newest one already; an older one cannot be added."""
        newest = self.current.latest_version()
        if newest is not None and date.toordinal() <= newest:
            if date.toordinal() == newest:
                return False
            raise ValueError(f"the history already holds a snapshot newer than {date}")
        old = self.current.read()
        if old is None:
            old = self.spark.createDataFrame([], self._schema(rows))
        record = F.struct(*self.keys, *self.fields)
        was, now = old.select(record.alias("_was"), "valid_from"), rows.select(record.alias("_now"))
        same_key = reduce(lambda x, y: x & y, [F.col(f"_was.{k}").eqNullSafe(F.col(f"_now.{k}")) for k in self.keys])
        goes_on = F.col("_was").eqNullSafe(F.col("_now"))
        # A row per key with its record before and now, kept on disk, as both parts are written from it.
        keys = was.join(now, same_key, "full_outer").persist(StorageLevel.DISK_ONLY)
        try:
            closed = keys.where(F.col("_was").isNotNull() & ~goes_on).select(
                "_was.*", "valid_from", F.lit(date).alias("valid_to"))
            current = keys.where(F.col("_now").isNotNull()).select(
                "_now.*", F.when(goes_on, F.col("valid_from")).otherwise(F.lit(date)).alias("valid_from"),
                F.lit(None).cast("date").alias("valid_to"))
            self._store(closed, current, date)
        finally:
            keys.unpersist()
        return True

    def read(self) -> DataFrame | None:
        """The history as of the newest snapshot; None before the first one."""
        newest = self.current.latest_version()
        if newest is None:
            return None
        columns = [*self.keys, *self.fields, "valid_from", "valid_to"]
        closed = self.spark.read.parquet(f"{self.root}/closed").where(
            F.col("snapshot").cast("date") <= F.lit(dt.date.fromordinal(newest))).select(*columns)
        current = self.current.read()
        return (closed if current is None else closed.unionByName(current.select(*columns))).withColumn(
            "is_current", F.col("valid_to").isNull())
