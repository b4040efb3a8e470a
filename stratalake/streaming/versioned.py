"""Versioned keyed tables on plain Parquet folders.

Plain Parquet has no MERGE and a folder that is being read cannot safely be overwritten,
so a keyed table is kept as a sequence of immutable versions. Rows are spread over a
fixed number of buckets by a hash of the key, and a version rewrites only the buckets a
change touches::

    <root>/layout/part-*.json                            bucket count, fixed by the first version
    <root>/versions/version=<n>/_bucket=<b>/part-*.parquet   buckets rewritten by version n
    <root>/commits/version=<n>/part-*.json                   commit marker, written last

The commit marker of a version is its bucket map: for every non-empty bucket, the
version whose folder holds its rows (at most one row per bucket, in one file). A version
becomes visible only once its marker exists, so a reader never sees a half-written
table. Versions are numbered by
the micro-batch id that produced them, which makes a replayed batch recognisable: its
version is already committed and the batch is skipped. Older versions stay readable.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "_bucket"


def _vname(version: int) -> str:
    return f"version={int(version):020d}"


class VersionedTable:
    """A keyed table stored as committed, bucketed Parquet versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str] = (),
                 buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self._wanted_buckets = int(buckets)
        self._stored_buckets: int | None = None

    @property
    def buckets(self) -> int:
        """Number of buckets: the one the table was first written with, whatever is asked for later."""
        if self._stored_buckets is None:
            try:
                layout = self.spark.read.schema("buckets int").json(f"{self.root}/layout").first()
            except AnalysisException:
                return self._wanted_buckets
            self._stored_buckets = self._wanted_buckets if layout is None else int(layout.buckets)
        return self._stored_buckets

    def _store_layout(self) -> None:
        """Write the bucket count before the first version that relies on it."""
        if self._stored_buckets is None:
            buckets = self.buckets
            if self._stored_buckets is None:
                self.spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.mode("overwrite").json(
                    f"{self.root}/layout")
                self._stored_buckets = buckets

    # ------------------------------------------------------------------ commits
    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("batch bigint, version bigint").json(f"{self.root}/commits")
        except AnalysisException:
            return None

    def latest_version(self) -> int | None:
        """Newest committed version, or None before the first commit."""
        commits = self._commits()
        if commits is None:
            return None
        row = commits.agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def is_committed(self, version: int) -> bool:
        commits = self._commits()
        if commits is None:
            return False
        return commits.where(F.col("version") == int(version)).limit(1).count() > 0

    def _has_marker(self, version: int) -> bool:
        try:
            return self.spark.read.schema("batch bigint").json(
                f"{self.root}/commits/{_vname(version)}").limit(1).count() > 0
        except AnalysisException:
            return False

    def state_before(self, version: int) -> tuple[int | None, bool]:
        """(newest committed version below ``version`` or None, whether ``version`` itself
        is committed). Micro-batches commit in order, so the version just below is looked
        up directly and the whole commit history is listed only when it is missing; the
        cost per batch does not grow with the age of the stream."""
        done = self._has_marker(version)
        if version > 0 and self._has_marker(version - 1):
            return version - 1, done
        commits = self._commits()
        if commits is None:
            return None, False
        v = F.col("version")
        row = commits.agg(F.max(F.when(v < int(version), v)).alias("prev")).first()
        prev = None if row["prev"] is None else int(row["prev"])
        return prev, done

    def next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def _publish(self, version: int, batch: int | None, mapping: dict[int, int]) -> None:
        """Write the commit marker of ``version``: its bucket map, as one file (a single
        row without a bucket for an empty table)."""
        b = int(batch if batch is not None else version)
        rows = [(b, k, v) for k, v in sorted(mapping.items())] or [(b, None, None)]
        self.spark.createDataFrame(rows, "batch bigint, bucket int, data_version bigint") \
            .coalesce(1).write.mode("overwrite").json(f"{self.root}/commits/{_vname(version)}")

    # ------------------------------------------------------------------ buckets
    def bucket_of(self, df: DataFrame) -> Column:
        """The bucket of each row: a hash of the key columns modulo the bucket count."""
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def bucket_map(self, version: int) -> dict[int, int]:
        """Bucket -> version holding it, for ``version`` (at most one entry per bucket)."""
        rows = self.spark.read.schema("bucket int, data_version bigint").json(
            f"{self.root}/commits/{_vname(version)}").where(F.col("bucket").isNotNull()).collect()
        return {int(r.bucket): int(r.data_version) for r in rows}

    def buckets_hit(self, keys: DataFrame) -> list[int]:
        """The buckets holding the keys of ``keys`` (at most the bucket count)."""
        return sorted(int(r[0]) for r in
                      keys.select(self.bucket_of(keys).alias(BUCKET)).distinct().collect())

    def _bucket_path(self, data_version: int, bucket: int) -> str:
        return f"{self.root}/versions/{_vname(data_version)}/{BUCKET}={bucket}"

    def _buckets_written(self, folder: str) -> list[int]:
        """The buckets with a file in a version's ``folder``, by the files' names: no row is read for it."""
        files = self.spark.read.schema(f"{BUCKET} int").parquet(folder).inputFiles()
        return sorted({int(re.search(rf"/{BUCKET}=(\d+)/[^/]*$", f)[1]) for f in files})

    def read(self, version: int | None = None, buckets: Sequence[int] | None = None
             ) -> DataFrame | None:
        """The table at ``version`` (default: the newest committed one), or only the
        given buckets of it; None before the first commit or when nothing is stored."""
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        mapping = self.bucket_map(v)
        wanted = mapping if buckets is None else {b: mapping[b] for b in buckets if b in mapping}
        if not wanted:
            return None
        paths = [self._bucket_path(dv, b) for b, dv in sorted(wanted.items())]
        return self.spark.read.parquet(*paths)

    def rewrite(self, version: int, touched: DataFrame,
                build: Callable[[DataFrame | None], DataFrame], batch: int | None = None,
                state: tuple[int | None, bool] | None = None,
                hit: Sequence[int] | None = None) -> bool:
        """Publish ``version``: every bucket holding a key of ``touched`` is rebuilt by
        ``build`` from its current rows (None when those buckets are empty); the other
        buckets are carried over unchanged. ``build`` must return the complete new rows
        of the touched buckets (rows it leaves out are deleted); it is not called when no bucket is
        touched. Returns False, writing nothing, when ``version`` is already committed. ``state`` (from
        :meth:`state_before`) and ``hit`` (from :meth:`buckets_hit`) may be passed when
        the caller already has them."""
        prev, done = self.state_before(version) if state is None else state
        if done:
            return False
        self._store_layout()
        previous = {} if prev is None else self.bucket_map(prev)
        hit = self.buckets_hit(touched) if hit is None else list(hit)
        mapping = {b: dv for b, dv in previous.items() if b not in hit}
        if hit:
            wanted = {b: previous[b] for b in hit if b in previous}
            current = (self.spark.read.parquet(*[self._bucket_path(dv, b) for b, dv in sorted(wanted.items())])
                       if wanted else None)
            rows = build(current)
            # Keys are unique in the table, so hashing spreads rows evenly over buckets; one
            # task per bucket writes one file per bucket.
            out = rows.withColumn(BUCKET, self.bucket_of(rows)).repartition(BUCKET)
            folder = f"{self.root}/versions/{_vname(version)}"
            out.write.mode("overwrite").partitionBy(BUCKET).parquet(folder)
            mapping.update({b: int(version) for b in self._buckets_written(folder)})
        self._publish(version, batch, mapping)
        return True

    def commit(self, df: DataFrame, version: int, batch: int | None = None,
               known_uncommitted: bool = False) -> bool:
        """Publish ``df`` as the whole table at ``version`` (every bucket rewritten).
        Returns False, writing nothing, when that version is already committed."""
        if not known_uncommitted and self.is_committed(version):
            return False
        if not self.keys:
            raise ValueError("a versioned table needs key columns")
        self._store_layout()
        folder = f"{self.root}/versions/{_vname(version)}"
        df.withColumn(BUCKET, self.bucket_of(df)).repartition(BUCKET).write.mode("overwrite") \
            .partitionBy(BUCKET).parquet(folder)
        self._publish(version, batch, {b: int(version) for b in self._buckets_written(folder)})
        return True
