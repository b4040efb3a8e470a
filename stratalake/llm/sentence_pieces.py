"""Encoding into the pieces of a SentencePiece vocabulary, and decoding.

The best segmentation of a text maximises the sum of its pieces' scores (Viterbi). It is found in
one pass over the characters: only the last positions within the length of the longest piece can
still be extended, and once the best paths to all of them run through one boundary, everything
before it is final and its ids are given out. Memory thus stays small for texts of any length.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm.common import read_corpus, texts_of

SPACE = "▁"  # stands for a space in the vocabulary file
UNKNOWN_PENALTY = 10.0


class PieceVocabulary:
    """Pieces, their scores, and ids for single bytes, from a SentencePiece model file."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self.pieces = {model.id_to_piece(i).replace(SPACE, " "): i for i in ids
                       if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.unknown_id = model.unk_id()
        self.longest = max(map(len, self.pieces))
        scores = {p: model.get_score(i) for p, i in self.pieces.items()}
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        # The score of each piece, and no chance for what only ends one (a single character can
        # stand for itself). Text that is not in here ends no piece, whatever comes before it.
        endings = {p[i:] for p in scores for i in range(len(p))}
        self.endings = {e: self.unknown_score if len(e) == 1 else -np.inf for e in endings} | scores
        self.bytes_of = np.full(model.get_piece_size(), b"", object)
        for piece, i in self.pieces.items():
            self.bytes_of[i] = piece.encode()
        for byte, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([byte])
        # Where a new word starts no piece can continue, if no piece has a space after other text.
        self.splits = not any(re.search("[^ ] ", p) for p in self.pieces)
        self.known: dict[str, bytes] = {}

    def stream(self, characters: Iterable[str]) -> Iterator[int]:
        """The ids of the best segmentation, as soon as they are certain. On equal scores the
        longer last piece wins. Characters outside the vocabulary become bytes."""
        ending, unknown, longest = self.endings.get, self.unknown_score, self.longest
        # Text not yet given out; for each place in it the best score and where its last piece starts.
        window, scores, back, end = "", [0.0], [0], 0
        check = 2 * longest
        for character in characters:
            window += character
            start = last = end
            end += 1
            value = ending(character)
            best = scores[start] + (unknown if value is None else value)
            while start and value is not None:
                start -= 1
                value = ending(window[start:])
                if value is not None and scores[start] + value >= best:
                    best, last = scores[start] + value, start
            scores.append(best)
            back.append(last)
            if end >= check:
                paths = set(range(end - longest + 1, end + 1))
                while len(paths) > 1:  # follow the furthest path back until all have met
                    furthest = max(paths)
                    paths.remove(furthest)
                    paths.add(back[furthest])
                meeting = paths.pop()
                if meeting:
                    yield from self._trace(window, back, meeting)
                    window, scores = window[meeting:], scores[meeting:]
                    back = [max(place - meeting, 0) for place in back[meeting:]]
                    end -= meeting
                # Wait for as much text again, so that each character is followed back a few times only.
                check = 2 * max(end, longest)
        yield from self._trace(window, back, end)

    def _trace(self, window: str, back: list[int], end: int) -> list[int]:
        """The ids of the best pieces of the first ``end`` characters."""
        ids = []
        while end:
            piece = window[back[end]:end]
            end = back[end]
            if piece in self.pieces:
                ids.append(self.pieces[piece])
            elif self.byte_ids:
                ids += [self.byte_ids[b] for b in reversed(piece.encode("utf-8", "surrogatepass"))]
            else:
                ids.append(self.unknown_id)
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, which starts as if after a space. Words seen before are looked up."""
        if not text:
            return np.empty(0, np.int32)
        spaced = " " + text
        if not self.splits:
            return np.fromiter(self.stream(spaced), np.int32)
        # Words without the space before them; further spaces belong to the word that follows.
        words = [w[1:] for w in re.split("(?<=[^ ])(?= )", spaced)] if "  " in spaced else text.split(" ")
        if len(self.known) > 500_000:
            self.known.clear()
        parts = list(map(self.known.get, words))
        for place, ids in enumerate(parts):
            if ids is None:
                word = words[place]
                parts[place] = ids = array("i", self.stream(" " + word)).tobytes()
                if len(word) <= 64:
                    self.known[word] = ids
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids made by ``encode``."""
        return b"".join(self.bytes_of[ids].tolist()).decode("utf-8", "surrogatepass")[1:]


_vocabularies: dict[str, PieceVocabulary] = {}


def vocabulary(model_file: str) -> PieceVocabulary:
    """The vocabulary of a model file, loaded once per Python process."""
    if model_file not in _vocabularies:
        _vocabularies[model_file] = PieceVocabulary(model_file)
    return _vocabularies[model_file]


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` of each text. Null and empty texts have no ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model_file)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = [pieces.encode(text or "") for text in texts_of(part)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(
                        pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate(ids)))],
                    names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` that the ids stand for. Null ids: null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model_file)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = [pieces.decode(x.values.to_numpy()) if x.is_valid else None for x in part.column("ids")]
                yield part.append_column("text", pa.array(texts, pa.string()))

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def document_pieces_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The ids of all documents, and the CRC-32 and length of the texts decoded from them."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_texts(encode_texts(read_corpus(spark, folder), model_file), model_file)
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_ids"), F.length("text").alias("n_chars"),
                          F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
