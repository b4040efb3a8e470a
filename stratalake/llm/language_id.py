"""Language identification with a convolutional network over bytes.

A text is read as UTF-8 in windows of fixed length that together cover all of it. Filters
several bytes wide slide over a window, each keeps its highest response, and a softmax layer
turns these into language probabilities; a text's probabilities are the mean over its
windows. The network is trained with numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratalake.llm.common import fold, read_corpus, saved, texts_of

UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """``filters[w]`` has the shape (w, 256, n): the weight of each byte at each place."""

    languages: list[str]
    window: int
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def responses(self, x: np.ndarray) -> list[np.ndarray]:
        """Filter responses (window, place, filter) for each width."""
        found = []
        for width, f in self.filters.items():
            places = x.shape[1] - width + 1
            z = f[0][x[:, :places]]
            for j in range(1, width):
                z += f[j][x[:, j:j + places]]
            found.append(z)
        return found

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled + self.bias, 0) @ self.out + self.out_bias
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def byte_pairs(self) -> tuple[np.ndarray, list[list[tuple[int, np.ndarray]]]]:
        """The filters as tables over pairs of bytes: those of all widths for the first two
        places side by side, then for each width the other places (in pairs, or single)."""
        pair = lambda f, j: (f[j][:, None] + f[j + 1][None]).reshape(65536, -1)
        rest = [[(j, pair(f, j) if j + 1 < width else f[j]) for j in range(2, width, 2)]
                for width, f in self.filters.items()]
        return np.concatenate([pair(f, 0) for f in self.filters.values()], axis=1), rest

    def predict(self, x: np.ndarray, rows: int = 64) -> np.ndarray:
        """Language probabilities of each window (row of bytes) of ``x``."""
        first, rest = self.byte_pairs()
        n = first.shape[1] // len(rest)
        parts = []
        for i in range(0, len(x), rows):
            places = np.ascontiguousarray(x[i:i + rows].T).astype(np.intp)  # place by place
            pairs = places[:-1] * 256 + places[1:]
            start = np.take(first, pairs, axis=0)
            best = []
            for k, (width, more) in enumerate(zip(self.filters, rest)):
                count = len(places) - width + 1
                z = start[:count, :, k * n:(k + 1) * n]
                for j, table in more:
                    z = z + np.take(table, (pairs if len(table) > 256 else places)[j:j + count], axis=0)
                best.append(z.max(axis=0))
            parts.append(np.concatenate(best, axis=1))
        return self.probabilities(np.concatenate(parts))


def windows(text: bytes, size: int, overlap: int = 3) -> np.ndarray:
    """All of ``text`` in rows of ``size`` bytes that overlap, the last padded with zeros."""
    step = size - overlap
    n = max(1, -(-(len(text) - overlap) // step))
    padded = np.zeros(n * step + overlap, np.uint8)
    padded[:len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, size)[::step]


def train(texts: list[str], languages: list[str], window: int = 160, n_filters: int = 16,
          widths: tuple[int, ...] = (2, 3, 4), epochs: int = 10, batch: int = 128, rate: float = 0.01,
          seed: int = 0) -> ByteNetwork:
    """Fit a network with Adam. Each epoch shows each text through a window at a random place,
    a third of them cut short so that brief texts are known too."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    y = np.searchsorted(names, languages)
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    n_all = n_filters * len(widths)
    net = ByteNetwork(names, window,
                      {w: rng.normal(0, 0.3, (w, 256, n_filters)).astype(np.float32) for w in widths},
                      np.zeros(n_all, np.float32),
                      rng.normal(0, 0.3, (n_all, len(names))).astype(np.float32),
                      np.zeros(len(names), np.float32))
    weights = [*net.filters.values(), net.bias, net.out, net.out_bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(raw))
        for chosen in np.split(order, range(batch, len(order), batch)):
            x = np.zeros((len(chosen), window), np.uint8)
            for row, i in enumerate(chosen):
                size = window if rng.random() > 0.33 else int(rng.integers(12, window))
                at = int(rng.integers(0, max(1, len(raw[i]) - size + 1)))
                part = raw[i][at:at + size]
                x[row, :len(part)] = np.frombuffer(part, np.uint8)
            found = net.responses(x)
            best = [z.argmax(axis=1) for z in found]
            pooled = np.concatenate([z.max(axis=1) for z in found], axis=1)
            error = net.probabilities(pooled)
            error[np.arange(len(chosen)), y[chosen]] -= 1
            error /= len(chosen)
            hidden = np.maximum(pooled + net.bias, 0)
            back = (error @ net.out.T) * (hidden > 0)
            slopes = []
            for k, (width, f) in enumerate(net.filters.items()):
                g = np.zeros_like(f)
                part = back[:, k * n_filters:(k + 1) * n_filters]
                for j in range(width):  # only the place of the highest response learns
                    np.add.at(g[j], (np.take_along_axis(x, best[k] + j, axis=1), np.arange(n_filters)), part)
                slopes.append(g)
            slopes += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for w, g, a, b in zip(weights, slopes, first, second):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                w -= rate * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)
    return net


def fit_languages(labelled: DataFrame, texts_per_language: int = 1_000, max_chars: int = 2_000,
                  seed: int = 0) -> ByteNetwork | None:
    """A network for the languages of ``labelled`` (text, lang). It learns from a bounded sample: of
    each language ``texts_per_language`` different pieces of ``max_chars`` characters, chosen by hash
    among all pieces of all its texts. None if no text with a letter has a language."""
    # Pieces are cut in one pass over a text, however long it is.
    pieces = labelled.where(F.col("lang").isNotNull()).select("lang", F.explode(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{max_chars}}}"), F.lit(0))).alias("text")).where(
        F.col("text").rlike(r"\p{L}")).select("lang", F.xxhash64(F.lit(seed), "text").alias("_mix"), "text")
    # Copies of a piece have one hash and count once. Only hashes are shuffled to find the first ones.
    hashes = saved(pieces.select("lang", "_mix").distinct(), "piece-hashes")
    sizes = hashes.groupBy("lang").agg(F.count(F.lit(1)).alias("_n"))
    # Hashes are uniform, so a threshold leaves a few times the pieces wanted, of any language.
    place = F.col("_mix").cast("double") / float(1 << 64) + 0.5
    # One row per language; the network has a class for each.
    low = hashes.join(F.broadcast(sizes), "lang").where(place * F.col("_n") <= 2 * texts_per_language + 100)
    ranked = low.withColumn("_rank", F.row_number().over(Window.partitionBy("lang").orderBy("_mix")))
    first = ranked.where(F.col("_rank") <= texts_per_language).select("lang", "_mix")
    found = pieces.join(F.broadcast(first), ["lang", "_mix"]).dropDuplicates(["lang", "_mix"])
    rows = sorted((r.lang, r._mix, r.text) for r in found.collect())
    return train([r[2] for r in rows], [r[0] for r in rows], seed=seed) if rows else None


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1), replacing columns of these
    names. Texts that are null or without a letter are ``und`` with score 0, as is every text
    when there is no network."""
    kept = docs.drop("lang_pred", "lang_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            pending, rows = [], 0

            def settle() -> None:
                if pending:
                    p = network.predict(np.concatenate([w for _, w in pending]))
                    sizes = [len(w) for _, w in pending]
                    means = np.add.reduceat(p, np.cumsum([0, *sizes[:-1]]), axis=0) / np.array(sizes)[:, None]
                    for (i, _), mean in zip(pending, means):
                        k = int(mean.argmax())
                        names[i], scores[i] = network.languages[k], min(1.0, float(mean[k]))

            for i, text in enumerate(texts_of(batch) if network else ()):
                if text and any(map(str.isalpha, text)):
                    pending.append((i, windows(text.encode("utf-8", "surrogatepass"), network.window)))
                    rows += len(pending[-1][1])
                    if rows >= 20_000:
                        settle()
                        pending, rows = [], 0
            settle()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, "lang_pred", "lang_score"])

    return kept.mapInArrow(run, ", ".join(
        f"`{n}` {t}" for n, t in [*kept.dtypes, ("lang_pred", "string"), ("lang_score", "double")]))


def document_languages_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four of five folds of them."""
    docs = read_corpus(spark, folder)
    held_out = fold(F.col("doc_id"), 5) == 0
    network = fit_languages(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), network).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
