"""Near-duplicate vectors through an index of pivot permutations.

A vector is described by the order of its nearest reference points (pivots). Similar vectors
share most of them, so vectors are posted to inverted lists, one for each pair of pivots, and all
vectors on a list share at least two. Their cosines are then computed exactly. With about as many
pivots as the square root of the number of vectors, the lists of scattered vectors stay short.

No two pivots are close to each other, so a large group of similar vectors has few pivots of its
own, and all vectors near such a pivot are also posted to a list of that pivot alone. By the
triangle inequality a vector close enough to its pivot meets all its links there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm.common import read_corpus, runs, saved
from stratalake.llm.components import connected_components


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1).astype(np.float64)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # squares of tiny or huge values stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, n_pivots: int, least_cosine: float, seed: int = 0) -> np.ndarray:
    """Up to ``n_pivots`` of the distinct vectors, those with the smallest seeded hash that are
    more than two link angles from all chosen before."""
    rows = vectors.select("vector").orderBy(F.xxhash64(F.lit(seed), "vector")).limit(4 * n_pivots).toArrow()
    if not rows.num_rows:
        return np.empty((0, 0))
    drawn = _unit(_matrix(rows.column("vector")))
    apart, open_, chosen = _cosine(2 * _angle(least_cosine)), np.ones(len(drawn), bool), []
    while open_.any() and len(chosen) < n_pivots:
        chosen.append(int(open_.argmax()))
        open_ &= drawn @ drawn[chosen[-1]] < apart
        open_[chosen[-1]] = False
    return drawn[chosen]


def _angle(cosine: float | np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def _cosine(angle: float | np.ndarray) -> np.ndarray:
    return np.cos(np.minimum(angle, np.pi))


def post_vectors(x: np.ndarray, pivots: np.ndarray, nearest: int, least_cosine: float
                 ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """For unit vectors: their ``nearest`` pivots in ascending order, which of these are near
    (within three link angles), and the lists each vector is posted to: p * (n + 1) for a near
    pivot p of n, p * n + q for a pair.

    A vector within two link angles of its first pivot has all its links within three of it. If
    no more than ``nearest`` pivots can be as close to a link as that one, they all are on its
    list, and the vector needs no lists of pairs."""
    n, slack = len(pivots), 1e-6
    link, angles = _angle(least_cosine), _angle(x @ pivots.T)
    order = np.argsort(angles, axis=1, kind="stable")
    own = np.sort(order[:, :nearest], axis=1)
    near = (np.take_along_axis(angles, own, axis=1) <= 3 * link + slack) | (n == 1)  # an only pivot takes all
    first = np.take_along_axis(angles, order[:, :1], axis=1)[:, 0]
    met = first <= 2 * link
    if n > nearest:
        met &= np.take_along_axis(angles, order[:, nearest:nearest + 1], axis=1)[:, 0] > first + 2 * link + slack
    pairs = np.array(list(combinations(range(own.shape[1]), 2)), np.int64).reshape(-1, 2)
    lists = own[:, pairs[:, 0]] * n + own[:, pairs[:, 1]]
    return own, near, [np.concatenate([o[c] * (n + 1), p[:0] if m else p]) for o, c, p, m in zip(own, near, lists, met)]


def inverted_lists(vectors: DataFrame, pivots: np.ndarray, nearest: int, least_cosine: float) -> DataFrame:
    """A row for each vector (node, weight, vector) and list that it is posted to."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1_000):
                batch = whole.slice(start, 1_000)
                own, near, lists = post_vectors(_unit(_matrix(batch.column("vector"))), pivots, nearest, least_cosine)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(list(own.astype(np.int32)), pa.list_(pa.int32())),
                     pa.array(list(near), pa.list_(pa.bool_())), pa.array(lists, pa.list_(pa.int64()))],
                    names=[*batch.schema.names, "pivots", "near", "lists"])

    posted = vectors.mapInArrow(post, "node long, weight long, vector array<float>, pivots array<int>, "
                                      "near array<boolean>, lists array<long>")
    return posted.select(F.explode("lists").alias("list"), "node", "weight", "vector", "pivots", "near")


def _counted_here(own: np.ndarray, near: np.ndarray, a: np.ndarray, b: np.ndarray, key: int, n_pivots: int) -> np.ndarray:
    """Which pairs count on list ``key``: that of the first pivot near both, or else that of the
    first two pivots they share."""
    alone = key // n_pivots == key % n_pivots
    here = np.ones(len(a), bool)
    several = near.sum(axis=1) > 1
    ask = np.flatnonzero(several[a] & several[b]) if alone else np.arange(len(a))
    a, b = a[ask], b[ask]
    same = own[a][:, :, None] == own[b][:, None, :]
    both = (same & near[a][:, :, None] & near[b][:, None, :]).any(axis=2)
    if alone:
        here[ask] = np.take_along_axis(own[a], both.argmax(axis=1)[:, None], axis=1)[:, 0] == key % n_pivots
    else:
        order = np.argsort(~same.any(axis=2), axis=1, kind="stable")[:, :2]
        two = np.take_along_axis(own[a], order, axis=1)
        here[ask] = ~both.any(axis=1) & (two[:, 0] * n_pivots + two[:, -1] == key)
    return here


def _linked(group: pa.Table, n_pivots: int, least: float, rows: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """Links of a list's vectors: how many others each has, and a group number for each. Every
    pair is counted on one list only. Of a long list this sees two blocks, and looks at the
    pairs between them, or one block with the pairs inside."""
    x, own = _unit(_matrix(group.column("vector"))), _matrix(group.column("pivots")).astype(np.int64)
    near = _matrix(group.column("near")).astype(bool)
    weight, key = group.column("weight").to_numpy(), group.column("list")[0].as_py()
    block, left, right = (group.column(c).to_numpy() for c in ("block", "left", "right"))
    counts, label = np.zeros(len(x), np.int64), np.arange(len(x))
    across = left[0] != right[0]
    ones, others = np.flatnonzero(block == left[0]), np.flatnonzero(block == right[0])
    for start in range(0, len(ones), rows):
        i, j = np.nonzero(x[ones[start:start + rows]] @ x[others].T >= least)
        i, j = ones[i + start], others[j]
        i, j = i[i != j], j[i != j]
        for at in range(0, len(i), 200_000):
            a, b = i[at:at + 200_000], j[at:at + 200_000]
            here = _counted_here(own, near, a, b, key, n_pivots)
            a, b = a[here], b[here]
            np.add.at(counts, a, weight[b])
            if across:
                np.add.at(counts, b, weight[a])
            while len(a):  # the smaller label spreads over the links
                low = np.minimum(label[a], label[b])
                apart = label[a] != label[b]
                if not apart.any():
                    break
                np.minimum.at(label, label[a], low)
                np.minimum.at(label, label[b], low)
                label = label[label]
    while (label != label[label]).any():
        label = label[label]
    return counts, label


def link_vectors(vectors: DataFrame, least_cosine: float = 0.95, nearest: int = 7, list_share: int = 5_000,
                 seed: int = 0) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): vec_id, n_links (other vectors with a cosine
    of at least ``least_cosine``), component_id (the smallest vec_id reachable) and kept.

    Equal vectors are searched as one and counted in full. Vectors that are null, empty, zero or
    hold a null or non-finite value link with nothing. All vectors need the same length."""
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.coalesce(~bad & F.exists("embedding", lambda v: v != 0), F.lit(False))
    rows = saved(vectors.select(F.col("vec_id").cast("long"), F.when(usable, F.col("embedding").cast("array<float>"))
                                .alias("vector")), "vectors")
    distinct = saved(rows.where("vector is not null").groupBy("vector").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("weight")).where("node is not null"), "distinct-vectors")
    n_pivots = max(16, math.isqrt(distinct.count()))
    pivots = choose_pivots(distinct, n_pivots, least_cosine, seed)
    if len(pivots):
        posted = saved(inverted_lists(distinct.select("node", "weight", "vector"), pivots, nearest, least_cosine),
                       "pivot-lists")
        long_lists = saved(posted.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / list_share).cast("int").alias("blocks"))
                           .where("blocks > 1"), "long-lists")
        # Every two blocks of a long list meet in a task of their own.
        split = posted.join(long_lists, "list", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn(
            "block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn(
            "left", F.least("block", "other")).withColumn("right", F.greatest("block", "other")).drop(
            "blocks", "other").withColumn("task", F.xxhash64("list", "left", "right"))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group in runs(batches, "task"):
                if group.num_rows > 1:
                    node = group.column("node").to_numpy()
                    counts, label = _linked(group, len(pivots), least_cosine)
                    some = np.flatnonzero((counts > 0) | (label != np.arange(len(label))))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(node[some]), pa.array(node[label[some]]), pa.array(counts[some])], names=["a", "b", "n"])

        found = saved(split.repartition("task").sortWithinPartitions("task", "node").mapInArrow(
            search, "a long, b long, n long"), "vector-links")
    else:
        found = rows.sparkSession.createDataFrame([], "a long, b long, n long")
    parts = connected_components(found.select("a", "b"))
    counts = found.groupBy("a").agg(F.sum("n").alias("n"))
    known = saved(distinct.join(counts, F.col("node") == F.col("a"), "left").drop("a").join(
        parts.withColumnRenamed("node", "p"), F.col("node") == F.col("p"), "left").select(
        F.col("vector").alias("_vector"), (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("_links"),
        F.coalesce("component", "node").alias("_component")), "vector-classes")
    component = F.coalesce("_component", "vec_id")
    return rows.join(known, F.col("vector") == F.col("_vector"), "left").select(
        "vec_id", F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def embedding_links_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings, whatever their labels."""
    return link_vectors(read_corpus(spark, folder, "embeddings"))
