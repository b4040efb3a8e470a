"""Similarity self-join of documents on word n-grams, by T-occurrence search.

Two documents link when the Jaccard similarity of their sets of n-word shingles reaches a
threshold. Such documents share one of the few rarest shingles of each, so rare shingles gather
the candidates into groups. Inside a group an inverted index answers, for one document after the
other, which documents occur on at least T of its shingles' lists (DivideSkip): the longest T-1
lists are set aside, the short ones are merged through a heap, and only documents found there
are looked up in the long ones by binary search. A document leaves the index once it is found, so
a group of copies costs one answer per document and not one per pair.

A group too large for one task is cut into blocks. Each block is searched together with the first
one, which ties most of a group of near copies together. Only the documents left outside are then
searched against all blocks.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from stratalake.llm.common import read_corpus, runs, saved
from stratalake.llm.components import connected_components
from stratalake.llm.shingles import mix, sequence_hashes, texts_words

_BUCKETS = 1 << 20
_LISTED_BITS = 1 << 27


def text_shingles(batch: pa.RecordBatch, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashes of each text's words and, in 56 bits, of its shingles. A text with fewer than
    ``size`` words has its whole sequence as its only shingle, one without words none."""
    for _, counts, words in texts_words(batch.column("text"), lower=True):
        shingles = sequence_hashes(words, size) >> np.uint64(8)
        start = 0
        for n in counts.tolist():
            own = words[start:start + n]
            if n >= size:
                yield own, shingles[start:start + n - size + 1]
            else:
                yield own, mix(sequence_hashes(own, n) + np.uint64(n)) >> np.uint64(8) if n else shingles[:0]
            start += n


def shingle_sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a batch."""
    return (np.unique(shingles) for _, shingles in text_shingles(batch, size))


def set_key(shingles: np.ndarray) -> int:
    return int(mix(shingles).sum(dtype=np.uint64).view(np.int64))


def common_words(docs: DataFrame) -> np.ndarray:
    """How common the words of each hash bucket are, as a power of two (0: not common). Counted
    over all documents; the table's size is fixed. A shingle of uncommon words hardly ever recurs by
    chance. It only orders shingles by rarity, and any order gives the same links."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_BUCKETS, np.int64)
        for batch in batches:
            for _, _, words in texts_words(batch.column("text"), lower=True):
                total += np.bincount((words >> np.uint64(44)).astype(np.int64), minlength=_BUCKETS)
        often = np.flatnonzero(total > 8 * total.mean() + 8)
        yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(total[often])], names=["bucket", "n"])

    counted = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toArrow()
    level = np.zeros(_BUCKETS, np.int64)
    level[counted.column("bucket").to_numpy()] = np.log2(counted.column("n").to_numpy().astype(float) + 1) + 1
    return level


def _first_shingles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document its doc_id, set size, a key equal for equal sets (null: no words), and the
    rarest shingles, of which any linked document has one among its own rarest."""
    level = common_words(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, rare, sketches = [], [], [], []
            for words, shingles in text_shingles(batch, size):
                common = level[(words >> np.uint64(44)).astype(np.int64)]
                rank = sum(common[j:j + len(shingles)] for j in range(min(size, len(words))))
                # With its rank in the upper bits, a shingle sorts by rarity.
                ranked = np.unique(shingles | (np.minimum(rank, 255).astype(np.uint64) << np.uint64(56)))
                s, n = ranked & np.uint64((1 << 56) - 1), len(ranked)
                sizes.append(n)
                keys.append(set_key(s) if n else None)
                sketches.append(parity_sketch(s))
                count = n - -(-percent * n // 100) + 1 if n else 0
                rare.append(s[:count].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(rare, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "key", "rare", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, key long, rare array<long>, sketch binary")


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit per hash value modulo a power of two near the set's size: whether an odd number
    of shingles has it. Two sets differ in at least as many shingles as their sketches in bits."""
    bits = max(64, 1 << int(len(shingles)).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def may_link(sketches: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may link to any other of the group, judged by their sketches. Sets that are
    linked are never ruled out."""
    width = min(map(len, sketches))
    # Halves of a longer sketch, combined by exclusive or, give the shorter one.
    bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width // 8)) for s in sketches])
    kept = np.zeros(len(sizes), bool)
    for i in range(len(sizes)):
        if not kept[i]:
            apart = np.bitwise_count(bits ^ bits[i]).sum(axis=1, dtype=np.int64)
            near = (100 + percent) * apart <= (100 - percent) * (sizes + sizes[i])
            near[i] = False
            if near.any():
                kept[i] = True
                kept |= near
    return kept


class InvertedLists:
    """Documents by shingle. Each (shingle, document) is one number, and all are sorted."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.n = len(sets)
        self.sizes = np.array([len(s) for s in sets])
        _, places = np.unique(np.concatenate(sets), return_inverse=True)
        self.shingles = np.split(places, np.cumsum(self.sizes)[:-1])
        self.there = np.ones(self.n, bool)
        self.held = self.n
        self.entries = np.sort(places * self.n + np.repeat(np.arange(self.n), self.sizes))

    def remove(self, found: np.ndarray) -> None:
        self.there[found] = False
        left = int(self.there.sum()) if self.n > 64 else self.held
        if 2 * left < self.held:  # shorten the lists
            self.entries, self.held = self.entries[self.there[self.entries % self.n]], left

    def occurring(self, doc: int, percent: int) -> np.ndarray:
        """Documents in the index whose similarity to ``doc`` is ``percent`` or more."""
        own = self.shingles[doc]
        least = -(-percent * len(own) // 100)  # T: the overlap that any linked document has
        starts = np.searchsorted(self.entries, own * self.n)
        ends = np.searchsorted(self.entries, (own + 1) * self.n)
        order = np.argsort(ends - starts, kind="stable")
        short, long = order[:len(own) - least + 1], order[len(own) - least + 1:]
        merged = heapq.merge(*((self.entries[starts[i]:ends[i]] % self.n).tolist() for i in short.tolist()))
        counts = {d: sum(1 for _ in same) for d, same in groupby(merged) if self.there[d] and d != doc}
        if not counts:
            return np.empty(0, np.int64)
        found, overlap = np.array(list(counts)), np.array(list(counts.values()))
        for i in range(0, len(found), 1000):  # probe the long lists for all of them at once
            wanted = own[long][:, None] * self.n + found[None, i:i + 1000]
            at = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
            overlap[i:i + 1000] += (self.entries[at] == wanted).sum(axis=0)
        union = len(own) + self.sizes[found] - overlap
        return found[100 * overlap >= percent * union]


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set of its connected group."""
    lists, group = InvertedLists(sets), np.arange(len(sets))
    for first in range(len(sets)):
        if lists.there[first]:
            lists.remove(np.array([first]))
            open_sets = [first]
            while open_sets:
                found = lists.occurring(open_sets.pop(), percent)
                if len(found):
                    lists.remove(found)
                    group[found] = first
                    open_sets.extend(found.tolist())
    return group


def _large_groups(members: DataFrame, block_shingles: int, name: str = "blocks") -> DataFrame:
    return members.groupBy("head").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias(name))


def _part(n: str) -> Column:
    return F.pmod(F.xxhash64("key"), F.col(n))


def first_tasks(members: DataFrame, large: DataFrame) -> DataFrame:
    """``members`` (head, key, n_shingles) with the tasks that search them: one for each group,
    or for each block of a large one. The first block goes to all tasks of its group."""
    blocks = F.coalesce("blocks", F.lit(1))
    return members.join(large, "head", "left").withColumn("blocks", blocks).withColumn("block", F.explode(
        F.when(_part("blocks") == 0, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(
            F.array(_part("blocks"))))).withColumn("task", F.xxhash64("head", "block")).drop("blocks", "block")


def rest_tasks(members: DataFrame, rest: DataFrame, large: DataFrame, block_shingles: int) -> DataFrame:
    """Tasks in which every member of ``rest`` meets all members of its large group."""
    sizes = large.join(_large_groups(rest, block_shingles, "parts"), "head")
    count = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    every = members.join(sizes, "head").select(*members.columns, _part("blocks").alias("block"), count("parts").alias("part"))
    own = rest.join(sizes, "head").select(*members.columns, count("blocks").alias("block"), _part("parts").alias("part"))
    return every.unionByName(own).distinct().withColumn("task", F.xxhash64("head", "block", "part")).drop("block", "part")


def only_listed(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without most of those whose doc_id is not in ``listed``. A bit table
    of a fixed size says which ids may be: no listed one is lost, and a join removes the rest."""

    def places(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        place = mix(ids.to_numpy().astype(np.int64).view(np.uint64)) % np.uint64(_LISTED_BITS)
        return (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bits = places(batch.column("doc_id"))
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(bits.view(np.int64))], names=["word", "bits"])

    marked = listed.where("doc_id is not null").select("doc_id").mapInArrow(mark, "word long, bits long").groupBy(
        "word").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(_LISTED_BITS // 64, np.uint64)
    table[marked.column("word").to_numpy()] = marked.column("bits").to_numpy().view(np.uint64)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bits = places(batch.column("doc_id"))
            yield batch.filter(pa.array((table[words] & bits) != 0))

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(keep, "doc_id long, text string")


def link_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                   block_shingles: int = 2_000_000) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id, the smallest
    doc_id reachable over links of at least ``percent`` similarity.

    Words are lower-cased (A-Z) runs without ASCII white space. Texts without words (null,
    empty) link with nothing. Documents with equal sets are searched as one. Rows that share a
    doc_id are one document for the search: they end up in the component of all their texts.
    No task searches many more than twice ``block_shingles`` shingles at once."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    firsts = saved(_first_shingles(docs, shingle_words, percent), "first-shingles")
    # Linked sets differ in size by the threshold at most, so they are in the same or in
    # neighbouring size classes; each set also joins the class above its own. It does so after
    # the shuffle, which moves a shingle once.
    own_class = (F.floor(F.log(F.col("n_shingles").cast("double")) / -math.log(percent / 100) + 1e-9)
                 if percent < 100 else F.col("n_shingles"))
    classes = F.array("class", F.col("class") + 1) if percent < 100 else F.array("class")
    rows = firsts.where("key is not null").select(
        "key", "n_shingles", F.explode("rare").alias("shingle")).repartition("shingle").withColumn(
        "class", own_class).select("key", "n_shingles", "shingle", F.explode(classes).alias("class"))
    same = Window.partitionBy("shingle", "class")
    # The smallest key with a rare shingle in a size class heads the group of all that have it;
    # small sketches of the sets then rule out most that merely share a passage.
    groups = saved(rows.select("key", "n_shingles", F.min("key").over(same).alias("head"), F.max("key").over(same).alias("last"))
                   .where("head <> last").select("head", "key", "n_shingles").distinct(), "shingle-groups")

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "task"):
            near = may_link(group.column("sketch").to_pylist(), group.column("n_shingles").to_numpy(), percent)
            yield from group.select(["head", "key", "n_shingles"]).filter(pa.array(near)).to_batches()

    sketches = firsts.where("key is not null").groupBy("key").agg(F.first("sketch").alias("sketch"))

    def near_members(tasks: DataFrame, name: str) -> DataFrame:
        return saved(tasks.join(sketches, "key").repartition("task").sortWithinPartitions("task").mapInArrow(
            select, "head long, key long, n_shingles long"), name)

    large = saved(_large_groups(groups, block_shingles).where("blocks > 1"), "large-groups")
    if large.isEmpty():
        near = near_members(groups.withColumn("task", F.col("head")), "near-groups")
    else:
        near = near_members(first_tasks(groups, large), "near-groups")
        rest = saved(groups.join(large.select("head"), "head", "left_semi").join(near, ["head", "key"], "left_anti"),
                     "unmatched-sketches")
        near = saved(near.unionByName(near_members(rest_tasks(groups, rest, large, block_shingles), "near-rest"))
                     .distinct(), "all-near-groups")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch, shingle_words))
            whole = pa.RecordBatch.from_arrays(
                [batch.column("task"), batch.column("key"), pa.array([s.tobytes() for s in found], pa.binary())],
                names=["task", "key", "shingles"])
            # Where a doc_id is repeated, only the text that the key was made from counts.
            yield whole.filter(pa.array([set_key(s) == key for s, key in zip(found, batch.column("key").to_pylist())],
                                        pa.bool_()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(sets(batches), "task"):
            keys = group.column("key").to_numpy()
            first = linked_groups([np.frombuffer(s.as_py(), np.uint64) for s in group.column("shingles")], percent)
            linked = np.flatnonzero(first != np.arange(len(first)))
            yield pa.RecordBatch.from_arrays([pa.array(keys[linked]), pa.array(keys[first[linked]])], names=["a", "b"])

    def links(tasks: DataFrame) -> DataFrame:
        readers = saved(firsts.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("doc_id")).join(
            tasks.groupBy("key").agg(F.collect_list("task").alias("tasks")), "key"), "group-readers")
        # Texts move to their groups, as they take less room than their sets.
        members = only_listed(docs.where("text is not null"), readers).join(readers, "doc_id").select(
            F.explode("tasks").alias("task"), "key", "text")
        return members.repartition("task").sortWithinPartitions("task", "key").mapInArrow(search, "a long, b long")

    large = saved(_large_groups(near, block_shingles).where("blocks > 1"), "large-near-groups")
    if large.isEmpty():
        edges = links(near.withColumn("task", F.col("head")))
    else:
        edges = saved(links(first_tasks(near, large)), "first-links")
        # Members of a group's largest component need no more links among each other.
        joined = saved(near.join(large.select("head"), "head", "left_semi").join(
            connected_components(edges), F.col("key") == F.col("node"), "left").select(
            *near.columns, F.coalesce("component", "key").alias("component")), "joined-members")
        most = joined.groupBy("head", "component").count().groupBy("head").agg(
            F.max_by("component", F.struct("count", "component")).alias("most"))
        rest = saved(joined.join(most, "head").where("component <> most").select(*near.columns), "unjoined-members")
        edges = edges.unionByName(links(rest_tasks(near, rest, large, block_shingles)))
    parts = saved(connected_components(edges), "components")
    placed = firsts.select("doc_id", "n_shingles", "key").join(
        parts, F.col("key") == F.col("node"), "left").withColumn("_class", F.coalesce("component", "key"))
    least = saved(placed.where("_class is not null").groupBy("_class").agg(F.min("doc_id").alias("_least")), "least-ids")
    return placed.join(least, "_class", "left").select(
        "doc_id", "n_shingles", F.coalesce("_least", "doc_id").alias("component_id"))


def document_links_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return link_documents(read_corpus(spark, folder), shingle_words=3, percent=90)
