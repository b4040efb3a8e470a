"""Removal of passages that repeat within or across documents.

A window of 20 words repeats if the same words start earlier: in a document with a smaller id, or
further up in the same one. Every word that such a window covers is removed.

Equal windows hold the same rarest-looking run of eight words (that with the smallest hash), so
this run decides the shard in which a window is looked up, and only runs that occur twice matter.
Passages around them are indexed per shard in an FM-index, once for each distinct wording; all
passages are then searched backward through it for the first place of each of their windows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from stratalake.llm.common import ascii_words, read_corpus, saved, texts_of
from stratalake.llm.fm_index import WordIndex
from stratalake.llm.shingles import mix, sequence_hashes, texts_words

WINDOW = 20
RUN = 8


def _order(doc_id: Column) -> Column:
    """Documents without an id come last."""
    return F.coalesce(doc_id.cast("long"), F.lit((1 << 63) - 1))


def window_runs(docs: DataFrame, window: int = WINDOW, run: int = RUN) -> DataFrame:
    """Consecutive windows of a document that share their smallest-hash run of words: the run's
    hash, a hash of the passage they cover, the first window's start and their number."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column("doc").to_numpy()
            for first, counts, words in texts_words(batch.column("text")):
                if len(words) < window:
                    continue
                grams = sequence_hashes(words, run)
                choice = np.lib.stride_tricks.sliding_window_view(grams, window - run + 1)
                chosen = np.arange(len(choice)) + choice.argmin(axis=1)
                owner = np.repeat(np.arange(len(counts)), counts)[:len(choice)]
                ends = np.cumsum(counts)
                inside = np.flatnonzero(np.arange(len(choice)) + window <= ends[owner])
                if not len(inside):
                    continue
                chosen, owner = chosen[inside], owner[inside]
                heads = np.flatnonzero(np.append(True, (np.diff(chosen) != 0) | (np.diff(owner) != 0)))
                n = np.diff(np.append(heads, len(inside)))
                start = inside[heads]
                passage = n.astype(np.uint64)
                for j in range(int(n.max()) + window - 1):
                    more = np.flatnonzero(j < n + window - 1)
                    passage[more] = passage[more] * np.uint64(0xA0761D6478BD642F) + words[start[more] + j]
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc[first + owner[heads]]), pa.array(grams[chosen[heads]].view(np.int64)),
                    pa.array(mix(passage).view(np.int64)),
                    pa.array((start - (ends - counts)[owner[heads]]).astype(np.int32)),
                    pa.array(n.astype(np.int32))], names=["doc", "run", "passage", "start", "n"])

    return docs.select("doc", "text").mapInArrow(cut, "doc long, run long, passage long, start int, n int")


def _passage_words(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """The word hashes of each wanted passage, cut from its first document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, out = batch.column("spans").to_pylist(), []
            for first, counts, words in texts_words(batch.column("text")):
                for i, at in enumerate((np.cumsum(counts) - counts).tolist()):
                    for s in spans[first + i]:
                        a = at + s["start"]
                        # Where a doc_id is repeated, its other texts may be too short.
                        if s["start"] + s["n"] + window - 1 <= counts[i]:
                            out.append((s["run"], s["passage"], batch.column("doc")[first + i].as_py(), s["start"],
                                        words[a:a + s["n"] + window - 1].tobytes()))
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                names=["run", "passage", "doc", "start", "words"])

    spans = wanted.groupBy("doc").agg(F.collect_list(F.struct("run", "passage", "start", "n")).alias("spans"))
    return docs.join(spans, "doc").select("doc", "text", "spans").mapInArrow(
        cut, "run long, passage long, doc long, start int, words binary")


def first_places(passages: DataFrame, n_shards: int, window: int = WINDOW) -> DataFrame:
    """For each passage the document and start at which each of its windows occurs first."""

    def search(shard: pa.Table) -> pa.Table:
        lengths = np.array([len(w) // 8 for w in shard.column("words").to_pylist()])
        words = np.frombuffer(b"".join(shard.column("words").to_pylist()), np.uint64)
        begin = np.cumsum(lengths) - lengths
        doc = np.repeat(shard.column("doc").to_numpy(), lengths)
        place = np.repeat(shard.column("start").to_numpy() - begin, lengths) + np.arange(len(words))
        order = np.lexsort((place, doc))
        key = np.empty(len(order), np.int64)
        key[order] = np.arange(len(order))
        at, first = WordIndex(words, lengths, key, window).matches()
        source = order[first]
        by_place = np.argsort(at)
        cuts = np.append(0, np.cumsum(lengths - window + 1)).astype(np.int32)
        lists = lambda v, t: pa.ListArray.from_arrays(pa.array(cuts), pa.array(v[source][by_place], t))
        return pa.table([shard.column("run"), shard.column("passage"), lists(doc, pa.int64()), lists(place, pa.int32())],
                        names=["run", "passage", "first_doc", "first_start"])

    return passages.withColumn("shard", F.pmod("run", F.lit(n_shards))).groupBy("shard").applyInArrow(
        search, "run long, passage long, first_doc array<long>, first_start array<int>")


def repeated_windows(docs: DataFrame, window: int = WINDOW, passages_per_shard: int = 40_000) -> DataFrame:
    """Per document (``doc``) the starts of its windows that also start earlier (``starts``)."""
    same = Window.partitionBy("run")
    found = saved(window_runs(docs, window).withColumn("_n", F.count(F.lit(1)).over(same)).where("_n > 1").drop("_n"),
                  "repeated-runs")
    wanted = saved(found.groupBy("run", "passage").agg(
        F.min(F.struct("doc", "start")).alias("at"), F.first("n").alias("n")).select(
        "run", "passage", "at.*", "n"), "passages")
    n_shards = max(1, math.ceil(wanted.count() / passages_per_shard))
    first = saved(first_places(_passage_words(docs, wanted, window), n_shards, window), "first-places")
    starts = F.expr("filter(transform(first_doc, (d, i) -> if(d < doc or (d = doc and first_start[i] < start + i),"
                    " int(start + i), null)), s -> s is not null)")
    return found.join(first, ["run", "passage"]).select("doc", starts.alias("starts")).where(
        "size(starts) > 0").groupBy("doc").agg(F.flatten(F.collect_list("starts")).alias("starts"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` (doc_id, text, any others) with repeated passages cut from ``text``, plus
    ``n_words`` before and ``n_removed``.

    A text that loses nothing stays as it is; of others the kept words remain, joined by single
    spaces. Null texts stay null. Rows that share a doc_id count as one document."""
    keyed = docs.drop("n_words", "n_removed").withColumn("_doc", _order(F.col("doc_id")))
    repeats = saved(repeated_windows(keyed.select(F.col("_doc").alias("doc"), "text"), window), "repeats").select(
        F.col("doc").alias("_doc"), F.col("starts").alias("_starts"))
    columns = [c for c in keyed.columns if c != "_doc"]
    joined = keyed.join(repeats, "_doc", "left").select(*[F.col(f"`{c}`") for c in columns], "_starts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_words, n_removed = texts_of(batch), [], []
            for i, starts in enumerate(batch.column("_starts")):
                words = ascii_words(texts[i])
                gone = 0
                if starts.is_valid:
                    s = starts.values.to_numpy()
                    change = np.zeros(max(len(words), int(s.max()) + window) + 1, np.int64)
                    np.add.at(change, s, 1)
                    np.add.at(change, s + window, -1)
                    covered = np.cumsum(change)[:len(words)] > 0
                    gone = int(covered.sum())
                    texts[i] = b" ".join([w for w, c in zip(words, covered.tolist()) if not c]).decode()
                n_words.append(len(words))
                n_removed.append(gone)
            arrays = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                                             names=[*columns, "n_words", "n_removed"])

    kinds = dict(keyed.dtypes)
    return joined.mapInArrow(cut, ", ".join(f"`{c}` {kinds[c]}" for c in columns) + ", n_words long, n_removed long")


def kept_words_digest(text: Column) -> Column:
    """SHA-256 of a text's words joined by single spaces."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(F.btrim(plain).cast("binary"), 256)


def document_repeats_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without repeated passages of 20 words or more, as digests."""
    return remove_repeats(read_corpus(spark, folder).select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", kept_words_digest(F.col("text")).alias("kept_sha256"))
