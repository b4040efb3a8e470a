"""Online packing of tokenized documents into training windows.

Documents are placed as they come, in one pass and without a shuffle. An array holds the number of
open windows at each fill level. A document goes where the sum of the squared counts becomes
smallest: that fills windows up and keeps the others spread over many levels, so that later
documents find one they fit exactly.

A document is cut only if it is longer than a window, if it finds no room while many windows are
open, or if it lies in one of the windows still open at the end. Those are dealt anew without gaps.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm.common import read_corpus, record_batch, texts_of
from stratalake.llm.packing import byte_bpe_encoder


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class OpenWindows:
    """The partly filled windows of one task. ``place`` and ``finish`` yield completed windows."""

    def __init__(self, capacity: int, most_open: int) -> None:
        self.capacity, self.most_open = capacity, most_open
        self.levels = np.zeros(capacity + 1, np.int64)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(capacity + 1)]
        self.n_open = 0

    def best_level(self, size: int) -> int:
        """The level whose window should take ``size`` more tokens; 0 stands for a new window."""
        here, there = self.levels[1:self.capacity - size + 1], self.levels[size + 1:]
        if not here.any():
            return 0
        # A window that moves from count a to count b changes the sum of squares by 2 * (b - a) + 2,
        # one that becomes full by 1 - 2 * a, and a new one by 2 * b + 1.
        change = np.where(here > 0, 2 * (there - here) + 2, np.iinfo(np.int64).max)
        if here[-1]:
            change[-1] = 1 - 2 * here[-1]
        best = int(change.argmin())
        return best + 1 if change[best] <= 2 * self.levels[size] + 1 else 0

    def put(self, piece: Piece, level: int) -> Iterator[list[Piece]]:
        window = []
        if level:
            window = self.windows[level].pop()
            self.levels[level] -= 1
            self.n_open -= 1
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            yield window
        else:
            self.windows[level].append(window)
            self.levels[level] += 1
            self.n_open += 1

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece.ids) >= self.capacity:
            full, piece = piece.cut(self.capacity)
            yield [full]
        while len(piece.ids):
            level, rest = self.best_level(len(piece.ids)), piece._replace(ids=piece.ids[:0])
            if not level and self.n_open >= self.most_open:
                level = int(self.levels.argmax())  # filling one of these lowers the sum most
                if level + len(piece.ids) > self.capacity:
                    piece, rest = piece.cut(self.capacity - level)
            yield from self.put(piece, level)
            piece = rest

    def finish(self) -> Iterator[list[Piece]]:
        """All open windows, their pieces dealt anew: full windows, then one for each power of two
        in what is left, as windows of such lengths need no padding."""
        pieces = [p for level in reversed(self.windows) for window in level for p in window]
        left = sum(len(p.ids) for p in pieces)
        window, room = [], 0
        for piece in pieces:
            while len(piece.ids):
                room = room or min(self.capacity, 1 << left.bit_length() - 1)
                part, piece = piece.cut(min(room, len(piece.ids)))
                window.append(part)
                room, left = room - len(part.ids), left - len(part.ids)
                if not room:
                    yield window
                    window = []


def pack_online(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 2048, end_id: int = 1,
                most_open: int = 1_000, keep_ids: bool = False) -> DataFrame:
    """One row per piece of each row of ``docs`` (doc_id, text; other columns are ignored): doc_id,
    start, length, ids_crc32, doc_tokens, sequence_id, offset and, if asked for, ids.

    A document's ids are those of its text (null: empty) and ``end_id``. ``capacity`` is a power of
    two. Every sequence is full or has a power of two as its length, so none needs padding. An empty
    table gives an empty result; repeated rows are packed each on their own."""
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = pa.schema([(n, pa.int64()) for n in names] + [("ids", pa.list_(pa.int32()))] * keep_ids)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, windows = byte_bpe_encoder(rank_file), OpenWindows(capacity, most_open)
        end = np.array([end_id], "<u4")

        def completed() -> Iterator[list[Piece]]:
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                    ids = np.concatenate([np.asarray(encoder.encode_to_numpy(text or "", allowed_special="all"), "<u4"), end])
                    yield from windows.place(Piece(doc_id, 0, ids, len(ids)))
            yield from windows.finish()

        out: list[list] = [[] for _ in schema]
        for sequence_id, window in enumerate(completed(), TaskContext.get().partitionId() << 40):
            offset = 0
            for p in window:
                row = (p.doc_id, p.start, len(p.ids), zlib.crc32(p.ids.tobytes()), p.doc_tokens, sequence_id, offset, p.ids)
                for column, value in zip(out, row):
                    column.append(value)
                offset += len(p.ids)
            if len(out[0]) >= 10_000:
                yield record_batch(schema, out)
                out = [[] for _ in schema]
        yield record_batch(schema, out)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        pack, ", ".join(f"{n} long" for n in names) + ", ids array<int>" * keep_ids)


def packed_documents_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed online into sequences of 2048 tokens."""
    return pack_online(read_corpus(spark, folder))
