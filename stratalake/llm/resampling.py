"""Importance resampling: draws documents that resemble a target text collection.

Words and word pairs are hashed into a fixed number of buckets and counted over the corpus and
over the target. A bucket's gain says how much more common it is in the target; a document's
weight is the mean gain of its features. Seeded Gumbel noise on top makes the highest scores a
random draw without replacement, in proportion to the weights.

The lowest score that is still drawn is found by counting: every job counts how many stored scores
reach each of a few thresholds and so narrows the interval that holds the cutoff. Only the rows
above it are then sorted for their ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratalake.llm.common import read_corpus, saved

# Digits, lower-cased letters and all characters beyond ASCII make words; the rest is space.
_WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
                    for b in range(256))
_BLOCK_BYTES = 1 << 20
_LAST_ID = (1 << 63) - 1


def text_features(text: bytes | None, n_buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Word count and buckets of all words and pairs of neighbouring words, for one block of the
    text after the other. A pair that spans two blocks counts with the later one."""
    text = (text or b"").translate(_WORD_BYTES)
    start, before = 0, []
    while start < len(text):
        end = text.find(b" ", start + _BLOCK_BYTES)
        end = len(text) if end < 0 else end
        words, start = text[start:end].split(), end
        if words:
            single = list(map(crc32, words))
            # The checksum of "a b" continues that of "a".
            spaced = map(crc32, repeat(b" "), before + single)
            pairs = map(crc32, words if before else words[1:], spaced)
            before = single[-1:]
            yield len(words), np.fromiter(chain(single, pairs), np.int64) % n_buckets


def bucket_counts(docs: DataFrame, n_buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                for _, buckets in text_features(text, n_buckets):
                    total += np.bincount(buckets, minlength=n_buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    found = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket long, n long").groupBy(
        "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket 1000 times the logarithm of its smoothed share of the target over that of the
    corpus, rounded down."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(float(t + 1) * float(all_corpus + n) / (float(s + 1) * float(all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighted(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_features and weight, the mean gain rounded down."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, weights = [], [], []
            for text in batch.column("text").to_pylist():
                words = features = total = 0
                for n, buckets in text_features(text, len(gains)):
                    words, features, total = words + n, features + len(buckets), total + int(gains[buckets].sum())
                n_words.append(words)
                n_features.append(features)
                weights.append(total // features if features else 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (n_words, n_features, weights))],
                names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def value_at(rows: DataFrame, column: str, place: int, thresholds: int = 15) -> int:
    """The value at ``place`` (1 is the smallest) of a long column without nulls, found by
    bisection: each job counts the rows up to some thresholds and keeps the part between two."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        cuts = sorted({low + (high - low) * i // (thresholds + 1) for i in range(1, thresholds + 1)})
        for cut, n in zip(cuts, rows.agg(*(F.count_if(F.col(column) <= cut) for cut in cuts)).first()):
            if n >= place:
                high = cut
                break
            low = cut + 1
    return low


def ranked(rows: DataFrame, order: list[str], rows_per_task: int = 1_000_000) -> DataFrame:
    """``rows`` with ``rank`` (1, 2, ...) in ``order``, sorted in ranges over many tasks."""
    tasks = max(1, math.ceil(rows.count() / rows_per_task))
    placed = saved(rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).withColumn(
        "_at", F.monotonically_increasing_id()), "ranked-rows").withColumn("_range", F.shiftright("_at", 33))
    # One row per range, so this window stays small.
    sizes = placed.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(sizes), "_range").select(
        *rows.columns, (F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1).alias("rank"))


def importance_draw(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20,
                    n_buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_features, weight, score and rank.

    ``percent`` of the documents with at least ``min_words`` words are drawn and ranked by score,
    ties by doc_id; all others have no rank. Texts without words (null, empty) have weight 0. Among
    equal scores a null doc_id comes last; of rows that share a doc_id and score, any may be drawn
    first. ``target`` needs a ``text`` only; if it is empty, rare features weigh most."""
    gains = bucket_gains(bucket_counts(docs, n_buckets), bucket_counts(target, n_buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = saved(weighted(docs, gains).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).withColumns(
        {"_down": -F.col("score"), "_id": F.coalesce("doc_id", F.lit(_LAST_ID)), "_row": F.monotonically_increasing_id()}),
        "importance-scores")
    result = ["doc_id", "n_words", "n_features", "weight", "score"]
    undrawn = F.lit(None).cast("long").alias("rank")
    fit = scored.where(F.col("n_words") >= min_words)
    n_drawn = percent * fit.count() // 100
    if not n_drawn:
        return scored.select(*result, undrawn)
    lowest = value_at(fit, "_down", n_drawn)
    tied = fit.where(F.col("_down") == lowest)
    last = value_at(tied, "_id", n_drawn - fit.where(F.col("_down") < lowest).count())
    drawn = (F.col("n_words") >= min_words) & (
        (F.col("_down") < lowest) | ((F.col("_down") == lowest) & (F.col("_id") <= last)))
    # Rows that share the last doc_id may go beyond the number drawn.
    rank = F.when(F.col("rank") <= n_drawn, F.col("rank")).alias("rank")
    return ranked(scored.where(drawn), ["_down", "_id", "_row"]).select(*result, rank).unionByName(
        scored.where(~drawn).select(*result, undrawn))


def resampled(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The documents drawn by :func:`importance_draw`, with all their columns."""
    drawn = importance_draw(docs, target, **options).where("rank is not null").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(*(docs[f"`{c}`"] for c in docs.columns))


def document_draw_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn towards the benchmark's texts."""
    return importance_draw(read_corpus(spark, folder), read_corpus(spark, folder, "benchmark"))
