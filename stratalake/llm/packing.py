"""Packing of tokenized documents into training sequences of a fixed length.

Documents are tokenized once, cut where they exceed a sequence, and placed with the
sum-of-squares rule: a piece goes to the open sequence for which the sum of the squared
counts of open sequences per residual gap becomes smallest. That keeps many different gaps
on hand, so later pieces find an exact fit. A new sequence is opened only if none has room,
and pieces come longest first.
"""

from __future__ import annotations

import base64
import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm.common import read_corpus, record_batch, saved, texts_of

# The split pattern of the byte-level vocabulary, with possessive repeats.
SPLIT_PATTERN = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
                 r"|\s++$|\s+(?!\S)|\s")
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

_encoders: dict = {}


def byte_bpe_encoder(rank_file: str):
    """The byte-level BPE encoder of a rank file, loaded once per Python process."""
    if rank_file not in _encoders:
        import tiktoken
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encoders[rank_file] = tiktoken.Encoding(
            "byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
    return _encoders[rank_file]


def token_pieces(docs: DataFrame, rank_file: str, capacity: int = 1024, end_id: int = 2,
                 keep_ids: bool = False) -> DataFrame:
    """One row per piece of each document: doc_id, piece, start, length, ids_crc32 and, if
    asked for, ids. A document's ids are those of its text (null: empty) and ``end_id``. Only
    documents longer than ``capacity`` are cut; all pieces but the first are then full."""
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64())]
                       + [("ids", pa.list_(pa.int32()))] * keep_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe_encoder(rank_file)
        end = np.array([end_id], "<u4")
        for batch in batches:
            out: list[list] = [[] for _ in schema]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                ids = np.concatenate([np.asarray(
                    encoder.encode_to_numpy(text or "", allowed_special="all"), "<u4"), end])
                first = (len(ids) - 1) % capacity + 1
                for piece, stop in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, stop - capacity) if piece else 0
                    part = ids[start:stop]
                    for column, value in zip(out, (doc_id, piece, start, len(part),
                                                   zlib.crc32(part.tobytes()), part)):
                        column.append(value)
                if len(out[0]) >= 20_000:
                    yield record_batch(schema, out)
                    out = [[] for _ in schema]
            yield record_batch(schema, out)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
        + ", ids array<int>" * keep_ids)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item, by the sum-of-squares rule, longest item first."""
    open_bins = np.zeros(capacity + 1, np.int64)
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    n_bins = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        before = open_bins[size:capacity]
        gap, target = capacity - size, -1
        if before.any():
            # Leaving gap g + size and joining gap g changes the sum of squares by
            # 2 * (count[g] - count[g + size]) + 2; a filled bin leaves it altogether.
            change = 2 * (open_bins[:capacity - size] - before) + 2
            change[0] = 1 - 2 * before[0]
            gap = int(np.where(before > 0, change, np.iinfo(np.int64).max).argmin())
            open_bins[gap + size] -= 1
            target = by_gap[gap + size].pop()
        else:
            target, n_bins = n_bins, n_bins + 1
        bins[i], offsets[i] = target, capacity - gap - size
        if gap:
            open_bins[gap] += 1
            by_gap[gap].append(target)
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 1024, pieces_per_task: int = 200_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``. Full pieces are sequences of their own;
    the others are dealt over tasks of about ``pieces_per_task`` rows, each of which leaves
    no more than a few sequences partly empty. An empty table gives an empty result."""
    stored = saved(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    full = stored.where(F.col("length") >= capacity).select(
        *pieces.columns, (-F.col("_row") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    part = stored.where(F.col("length") < capacity)
    tasks = max(1, math.ceil(part.count() / pieces_per_task))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        batches = [b for b in batches if b.num_rows]
        if batches:
            table = pa.Table.from_batches(batches).combine_chunks()
            bins, offsets = place(table.column("length").to_numpy(), capacity)
            first = TaskContext.get().partitionId() << 40
            placed = table.append_column("sequence_id", pa.array(bins + first)).append_column(
                "offset", pa.array(offsets))
            yield from placed.drop_columns(["_row"]).to_batches()

    placed = part.repartition(tasks, "_row").mapInArrow(
        fill, ", ".join(f"`{n}` {t}" for n, t in [*pieces.dtypes, ("sequence_id", "long"), ("offset", "long")]))
    return full.unionByName(placed)


def sequences(packed: DataFrame) -> DataFrame:
    """The ids of each sequence in order, from packed pieces that kept their ids."""
    return packed.groupBy("sequence_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))),
                              lambda p: p["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 1024,
                   keep_ids: bool = False) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text; other columns are ignored) and their places."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(token_pieces(docs, rank_file, capacity, keep_ids=keep_ids), capacity)


def packed_documents_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_corpus(spark, folder))
