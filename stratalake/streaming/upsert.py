"""Continuous keyed upsert of a stream into a versioned table (last write wins by a
sequence), restartable from its checkpoint. Each micro-batch rewrites only the key
buckets it touches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stratalake.operators.relational import latest_per_key
from stratalake.streaming.versioned import VersionedTable


class KeyedUpsert:
    """Merges micro-batches into the table under ``root``: for every key, the row
    greatest in ``order_by`` over everything seen so far. Batch ``b`` is published as
    version ``b``; a replayed batch is skipped."""

    def __init__(self, root: str, keys: Sequence[str], order_by: Sequence[str], buckets: int = 16):
        self.root, self.keys, self.order_by, self.buckets = root, list(keys), list(order_by), buckets

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        table = VersionedTable(batch.sparkSession, self.root, self.keys, self.buckets)
        latest = latest_per_key(batch, self.keys, self.order_by)

        def merge(cur):
            if cur is None:
                return latest
            return latest_per_key(cur.unionByName(latest.select(*cur.columns)), self.keys,
                                  self.order_by)

        table.rewrite(batch_id, latest, merge)


def stream_upsert(stream: DataFrame, root: str, checkpoint: str, keys: Sequence[str],
                  order_by: Sequence[str], available_now: bool = True,
                  buckets: int = 16) -> VersionedTable:
    sink = KeyedUpsert(root, keys, order_by, buckets)
    writer = (stream.writeStream.foreachBatch(sink.apply_batch)
              .option("checkpointLocation", checkpoint))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return VersionedTable(stream.sparkSession, root, keys, buckets)
