"""How many things are open at a time: running levels of starts and ends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_levels(events: DataFrame, keys: Sequence[str], span: int) -> DataFrame:
    """``keys``, ``moment``, ``change``, ``level`` and ``until`` for each moment at which something changes.

    ``events`` holds the keys, a whole-number ``moment`` and a ``change``, such as 1 for a start and -1
    for an end; changes of one moment count together. ``level`` is the sum of all changes up to the
    moment and lasts ``until`` the next one (NULL after the last). Each key is cut into spans of
    length ``span`` that are summed up apart, so even a key with most of the events is shared by
    many tasks; a key must not cover more than some thousands of spans."""
    keys = list(keys)
    changes = events.groupBy(*keys, "moment").agg(F.sum("change").alias("change")).where("change <> 0").withColumn(
        "_span", F.floor(F.col("moment") / span))
    by_span = Window.partitionBy(*keys).orderBy("_span")
    spans = changes.groupBy(*keys, "_span").agg(F.sum("change").alias("_sum"), F.min("moment").alias("_first")).select(
        *keys, "_span", (F.sum("_sum").over(by_span) - F.col("_sum")).alias("_before"),
        F.lead("_first").over(by_span).alias("_next"))
    within = Window.partitionBy(*keys, "_span").orderBy("moment")
    return changes.join(spans, [*keys, "_span"]).select(
        *keys, "moment", "change", (F.col("_before") + F.sum("change").over(within)).alias("level"),
        F.coalesce(F.lead("moment").over(within), "_next").alias("until"))
