"""Scoring of texts with a hidden Markov language model.

Hidden states move from word to word and emit word classes (hashes of word endings); a class
then emits one of its words in proportion to its count. Baum-Welch trains the states: each
task runs forward-backward over its texts and returns expected counts, which Spark adds up. The
model's size depends on the numbers of states and classes only, while word counts cover the
whole corpus and stay distributed. The scaled forward recursion gives a text's exact likelihood.

Texts are encoded once into blocks: documents as places in the block's own vocabulary, so that
counts are looked up for each distinct word of a block and not for each token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratalake.llm.common import ascii_words, fold, read_corpus, record_batch, saved

END = b" end"  # no word holds a space

_BLOCK = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_())),
                    ("lengths", pa.list_(pa.int64())), ("tokens", pa.binary()),
                    ("words", pa.list_(pa.int64())), ("classes", pa.list_(pa.int32())),
                    ("trained", pa.list_(pa.int64()))])


def encode_blocks(docs: DataFrame, n_classes: int, block_tokens: int = 1_000_000) -> DataFrame:
    """``docs`` (doc_id, text, held) as blocks of whole documents: their lengths, tokens, and
    the hash, class and count in training texts of each word of the block's vocabulary."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        class Vocabulary(dict):
            def __missing__(self, word: bytes) -> int:
                self[word] = place = len(self)
                return place

        number = TaskContext.get().partitionId() << 32
        size, vocabulary, ids, held, tokens = 0, Vocabulary(), [], [], []

        def block() -> pa.RecordBatch:
            lengths = np.array([len(t) for t in tokens])
            flat = np.concatenate(tokens)
            counts = np.bincount(flat[np.repeat(~np.array(held), lengths)], minlength=len(vocabulary))
            return record_batch(_BLOCK, [
                [number], [ids], [held], [lengths], [flat.tobytes()],
                [np.array([xxhash.xxh3_64_intdigest(w) for w in vocabulary], np.uint64).view(np.int64)],
                [np.array([zlib.crc32(w[-3:]) % n_classes for w in vocabulary], np.int32)], [counts]])

        for batch in batches:
            for doc_id, text, out in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "held"))):
                words = [w.lower() for w in ascii_words(text)] + [END]
                tokens.append(np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words)))
                ids.append(doc_id)
                held.append(bool(out))
                size += len(words)
                if size >= block_tokens:
                    yield block()
                    number, size = number + 1, 0
                    vocabulary, ids, held, tokens = Vocabulary(), [], [], []
        if ids:
            yield block()

    return docs.select("doc_id", "text", "held").mapInArrow(
        encode, "block long, doc_ids array<long>, held array<boolean>, lengths array<long>, tokens binary,"
                " words array<long>, classes array<int>, trained array<long>")


@dataclass
class MarkovModel:
    """Probabilities of a text's first state, of moves (from, to) and of classes (class, state)."""

    start: np.ndarray
    moves: np.ndarray
    emit: np.ndarray

    @classmethod
    def random(cls, n_states: int, n_classes: int, seed: int) -> MarkovModel:
        rng = np.random.default_rng(seed)
        emit = rng.gamma(2.0, size=(n_classes, n_states))
        moves = np.full((n_states, n_states), 0.1 / n_states) + 0.9 * np.eye(n_states)
        return cls(np.full(n_states, 1 / n_states), moves, emit / emit.sum(axis=0))


def by_step(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The longest sequences first, and how many are that long or longer at each step."""
    order = np.argsort(-lengths, kind="stable")
    alive = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max()), side="right")
    return order, alive


def log10_likelihoods(model: MarkovModel, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The exact log10 probability of each class sequence, by the scaled forward recursion."""
    order, alive = by_step(lengths)
    starts = (np.cumsum(lengths) - lengths)[order]
    total, a = np.zeros(len(lengths)), None
    for t, n in enumerate(alive):
        a = (model.start if a is None else a[:n] @ model.moves) * model.emit[classes[starts[:n] + t]]
        scale = a.sum(axis=1)
        a /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(lengths))
    out[order] = total
    return out


def text_pieces(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of pieces of at most ``size`` tokens in each text, and all their lengths."""
    n = -(-lengths // size)
    sizes = np.full(n.sum(), size)
    sizes[np.cumsum(n) - 1] = lengths - (n - 1) * size
    return n, sizes


def piece_borders(model: MarkovModel, classes: np.ndarray, lengths: np.ndarray, size: int
                  ) -> tuple[np.ndarray, np.ndarray]:
    """What the pieces of a text need to know of each other, one row per piece: how likely each state
    is at its first token given all earlier tokens, and how likely the tokens after the piece are for
    each state at the first of them.

    All pieces are first multiplied out to one matrix each, side by side; only these are chained."""
    n, sizes = text_pieces(lengths, size)
    order, alive = by_step(sizes)
    starts = (np.cumsum(sizes) - sizes)[order]
    width = len(model.start)
    carry = np.tile(np.eye(width, dtype=model.moves.dtype), (len(sizes), 1))
    emit = model.emit / model.emit.max(axis=1, keepdims=True)
    for t, k in enumerate(alive):
        seen = np.take(emit, classes[starts[:k] + t], axis=0)
        step = (carry[:k * width].reshape(k, width, width) * seen[:, None, :]).reshape(-1, width)
        np.matmul(step, model.moves, out=carry[:k * width])
        if t % 8 == 7 or k > alive[min(t + 1, len(alive) - 1)]:
            every = carry[:k * width].reshape(k, -1)
            every /= (every @ np.ones(width * width, every.dtype))[:, None]
    carry = carry.reshape(-1, width, width)
    carry[order] = carry.copy()
    enter = np.tile(model.start, (len(sizes), 1))
    ahead = np.ones_like(enter)
    order, alive = by_step(n)
    starts = (np.cumsum(n) - n)[order]
    for p in range(1, len(alive)):
        at = starts[:alive[p]] + p
        to = np.einsum("ni,nij->nj", enter[at - 1], carry[at - 1])
        enter[at] = to / to.sum(axis=1, keepdims=True)
    for p in range(len(alive) - 1, 0, -1):
        at = starts[:alive[p]] + p
        back = np.einsum("nij,nj->ni", carry[at], ahead[at])
        ahead[at - 1] = back / back.sum(axis=1, keepdims=True)
    return enter, ahead


def expected_counts(model: MarkovModel, classes: np.ndarray, lengths: np.ndarray, size: int = 1024,
                    tokens_at_once: int = 2_000_000) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected first states, moves and emissions of whole texts (the E step), in single
    precision: each step is scaled anew, so errors don't build up.

    Texts of more than ``size`` tokens are worked on in pieces that know what comes before and
    after them. The counts are the same for any size; memory depends on ``tokens_at_once``."""
    model = MarkovModel(*(np.asarray(x, np.float32) for x in (model.start, model.moves, model.emit)))
    n, sizes = text_pieces(lengths, size)
    first, last = np.cumsum(n) - n, np.cumsum(n) - 1
    enter = np.tile(model.start, (len(sizes), 1))
    ahead = np.ones_like(enter)
    if (n > 1).any():
        long = np.repeat(n > 1, n)
        enter[long], ahead[long] = piece_borders(model, classes[np.repeat(n > 1, lengths)], lengths[n > 1], size)
    goes_on = np.ones((len(sizes), 1), np.float32)
    goes_on[last] = 0
    begins = np.zeros(len(sizes), bool)
    begins[first] = True
    ends = np.cumsum(sizes)
    total = [np.zeros(x.shape) for x in (model.start, model.moves, model.emit)]
    cuts = [0, *(np.flatnonzero(np.diff(ends // tokens_at_once)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        counts = _piece_counts(model, classes[ends[a] - sizes[a]:ends[b - 1]], sizes[a:b], begins[a:b], enter[a:b],
                               ahead[a:b], goes_on[a:b])
        for x, y in zip(total, counts):
            x += y
    return tuple(total)


def _piece_counts(model: MarkovModel, classes: np.ndarray, lengths: np.ndarray, begins: np.ndarray, enter: np.ndarray,
                  ahead: np.ndarray, goes_on: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over pieces, each between its own borders. The move out of a piece that
    ``goes_on`` is counted with it."""
    order, alive = by_step(lengths)
    starts = (np.cumsum(lengths) - lengths)[order]
    enter, ahead, goes_on, begins = enter[order], ahead[order], goes_on[order], begins[order]
    seen = [classes[starts[:n] + t] for t, n in enumerate(alive)]
    emit = [np.take(model.emit, c, axis=0) for c in seen]
    forward, a, ones = [], None, np.ones(len(model.start), np.float32)
    for t, n in enumerate(alive):
        a = (enter if a is None else a[:n] @ model.moves) * emit[t]
        scale = (a @ ones)[:, None]
        a = a / scale
        emit[t] /= scale
        forward.append(a)
    moves, states, b = np.zeros(model.moves.shape), [], None
    for t in range(len(alive) - 1, -1, -1):
        on = alive[t + 1] if t + 1 < len(alive) else 0
        back = np.empty_like(forward[t])
        if on:
            follows = b * emit[t + 1]
            moves += forward[t][:on].T @ follows
            back[:on] = follows @ model.moves.T
        if on < alive[t]:  # the last tokens of their pieces
            ending = forward[t][on:]
            after = ahead[on:alive[t]] @ model.moves.T
            scale = ((ending * after) @ ones)[:, None]
            back[on:] = after / scale
            moves += ending.T @ (ahead[on:alive[t]] / scale * goes_on[on:alive[t]])
        b = back
        states.append(forward[t] * b)
    flat, weight = np.concatenate(seen[::-1]), np.concatenate(states)
    emitted = np.stack([np.bincount(flat, w, len(model.emit)) for w in weight.T], axis=1)
    return states[-1][begins].sum(axis=0), moves * model.moves, emitted


def baum_welch(blocks: DataFrame, n_states: int, n_classes: int, iterations: int, seed: int) -> MarkovModel:
    """Train on all texts of ``blocks`` that are not held out. Expected counts come back as
    one row per class; the driver holds the model only."""
    model = MarkovModel.random(n_states, n_classes, seed)
    columns = [f"s{k}" for k in range(n_states)]

    for _ in range(iterations):
        def expect(batches: Iterator[pa.RecordBatch], model: MarkovModel = model) -> Iterator[pa.RecordBatch]:
            # Rows below the classes: first states, then moves.
            total = np.zeros((n_classes + 1 + n_states, n_states))
            for batch in batches:
                for lengths, held, tokens, classes in zip(*batch.columns):
                    sizes, trained = lengths.values.to_numpy(), ~held.values.to_numpy(zero_copy_only=False)
                    if trained.any():
                        words = np.frombuffer(tokens.as_buffer(), np.int32)[np.repeat(trained, sizes)]
                        first, moves, emitted = expected_counts(model, classes.values.to_numpy()[words], sizes[trained])
                        total += np.concatenate([emitted, first[None], moves])
            rows = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), *map(pa.array, total[rows].T)], names=["row", *columns])

        counts = blocks.select("lengths", "held", "tokens", "classes").mapInArrow(
            expect, "row long, " + ", ".join(f"{c} double" for c in columns)).groupBy("row").agg(
            *[F.sum(c).alias(c) for c in columns]).toArrow()
        total = np.zeros((n_classes + 1 + n_states, n_states))
        total[counts.column("row").to_numpy()] = np.stack([counts.column(c).to_numpy() for c in columns], axis=1)
        # Add a little of the overall class distribution, so that every state can emit every class.
        emitted = total[:n_classes]
        overall = (emitted.sum(axis=1) + 0.5) / (emitted.sum() + 0.5 * n_classes)
        emitted = emitted + 5.0 * overall[:, None]
        first, moves = total[n_classes] + 1, total[n_classes + 1:] + 1
        model = MarkovModel(first / first.sum(), moves / moves.sum(axis=1, keepdims=True),
                            emitted / emitted.sum(axis=0))
    return model


def word_counts(blocks: DataFrame) -> DataFrame:
    """One row for each word of each block: its count in all training texts, its class, and
    whether it is the row that stands for the word in sums over words."""
    words = blocks.select("block", F.posexplode(F.arrays_zip("words", "classes", "trained")).alias("place", "w"))
    same = Window.partitionBy("word")
    return words.select("block", "place", F.col("w.words").alias("word"), F.col("w.classes").alias("class"),
                        F.col("w.trained").alias("n")).select(
        "block", "place", "class", F.sum("n").over(same).alias("count"),
        (F.row_number().over(same.orderBy("block")) == 1).alias("first"))


def score_texts(docs: DataFrame, n_states: int = 8, n_classes: int = 16_384, iterations: int = 8,
                seed: int = 0) -> DataFrame:
    """Scores of ``docs`` (doc_id, text, held) by a model learned from those not held out.

    Per document: n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (add-one unigram log10 probability) and score (log10 probability
    under the hidden Markov model). A null text counts as empty and has one token, its end.
    Both models keep room for one unseen word (the latter in each class)."""
    blocks = saved(encode_blocks(docs, n_classes), "lm-blocks")
    counts = saved(word_counts(blocks), "lm-counts")
    per_class = counts.where(F.col("first") & (F.col("count") > 0)).groupBy("class").agg(
        F.sum("count").alias("tokens"), F.count(F.lit(1)).alias("words")).toArrow()
    room = np.ones(n_classes)  # of each class: its tokens, its distinct words and one unseen word
    room[per_class.column("class").to_numpy()] += (
        per_class.column("tokens").to_numpy() + per_class.column("words").to_numpy())
    n_tokens, n_words = (sum(per_class.column(c).to_pylist()) for c in ("tokens", "words"))
    model = baum_welch(blocks, n_states, n_classes, iterations, seed)
    schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
                        ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()),
                        ("score", pa.float64())])

    def score(block: pa.Table, looked_up: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        lengths, tokens = np.array(row["lengths"]), np.frombuffer(row["tokens"], np.int32)
        count, of_class = (np.empty(looked_up.num_rows, np.int64) for _ in range(2))
        place = looked_up.column("place").to_numpy()
        count[place], of_class[place] = (looked_up.column(c).to_numpy() for c in ("count", "class"))
        summed = lambda per_word: np.add.reduceat(per_word[tokens], np.cumsum(lengths) - lengths)
        within = summed(np.log10((count + 1) / room[of_class]))
        return pa.Table.from_batches([record_batch(schema, [
            row["doc_ids"], row["held"], lengths, summed((count > 0).astype(np.int64)),
            np.full(len(lengths), n_tokens), summed(np.log10((count + 1) / (n_tokens + n_words + 1))),
            within + log10_likelihoods(model, of_class[tokens], lengths)])])

    return blocks.select("block", "doc_ids", "held", "lengths", "tokens").groupBy("block").cogroup(
        counts.select("block", "place", "class", "count").groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
               " base_score double, score double")


def document_scores_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; one fold of seven is held out of training."""
    return score_texts(read_corpus(spark, folder).select(
        "doc_id", "text", F.coalesce(fold(F.col("doc_id"), 7) == 2, F.lit(False)).alias("held")))
