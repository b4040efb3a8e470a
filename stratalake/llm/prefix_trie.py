"""Prefix trie of conversations: which openings they share, and how many tokens that saves.

A conversation is a path: one digest per turn, made from its role and text. Equal paths are united
first. Splitter paths, a hash sample of all, then cut the sorted paths into ranges. A node whose
path is no opening of a splitter has all its conversations in one range, so the task that reads the
range in order finishes it on the spot. The openings of the splitters form the skeleton, the only
nodes that lie in several ranges: each range returns its share of them, and the shares are added up.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalake.llm.common import record_batch, saved

_TURN = 16  # bytes of a turn's digest
_NO_IDS = sha256(b"").hexdigest()


def digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=_TURN).digest()


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of leading turns that two paths have in common."""
    low, high = 0, min(len(a), len(b)) // _TURN
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle * _TURN] == b[:middle * _TURN]:
            low = middle
        else:
            high = middle - 1
    return low


def paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: conv_id, path, the word count of each turn, and the path's key."""
    schema = pa.schema([("conv_id", pa.int64()), ("path", pa.binary()), ("words", pa.binary()), ("key", pa.binary())])
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary").alias(name)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("turn"), text("role"), text("text"),
                        F.lit(True).alias("said"))
    if conversations is not None:
        nothing = F.lit(None)
        rows = rows.unionByName(conversations.select(
            F.col("conv_id").cast("long").alias("conv_id"), nothing.cast(rows.schema["turn"].dataType).alias("turn"),
            nothing.cast("binary").alias("role"), nothing.cast("binary").alias("text"), F.lit(False).alias("said")))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, path, words = None, [], []

        def whole() -> tuple:
            joined = b"".join(path)
            return current, joined, np.array(words, "<i8").tobytes(), digest(joined)

        for batch in batches:
            done = []
            for conv_id, said, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "said", "role", "text"))):
                if conv_id != current:
                    if current is not None:
                        done.append(whole())
                    current, path, words = conv_id, [], []
                if said:
                    path.append(digest(b"%d:%b%b" % (len(role), role, text)))
                    words.append(len(text.split()))
            yield record_batch(schema, list(zip(*done)) or [[]] * 4)
        if current is not None:
            yield record_batch(schema, list(zip(whole())))

    return rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text").mapInArrow(follow, "conv_id long, path binary, words binary, key binary")


def united(walks: DataFrame) -> DataFrame:
    """One row per distinct path: its smallest conv_id, number of conversations n, and the SHA-256
    of their ids in order. Ids are joined by the thousands before those of a path meet."""
    walks = saved(walks, "conversation-paths")
    columns = ["key", "conv_id", "n", "ids", "path", "words"]
    schema = pa.schema([("key", pa.binary()), ("conv_id", pa.int64()), ("n", pa.int64()), ("ids", pa.binary()),
                        ("path", pa.binary()), ("words", pa.binary())])

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, path, words = (batch.column(c).to_pylist() for c in ("key", "conv_id", "path", "words"))
            starts = [i for i in range(len(keys)) if not i or keys[i] != keys[i - 1]]
            yield record_batch(schema, [list(c) for c in zip(*(
                (keys[a], ids[a], b - a, ",".join(map(str, ids[a:b])).encode(), path[a], words[a])
                for a, b in zip(starts, [*starts[1:], len(keys)])))] or [[]] * 6)

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ends = None, None
        finished = lambda: (*held, ends.hexdigest())
        out = pa.schema([*(schema.field(c) for c in ("key", "conv_id", "n", "path", "words")), ("ends", pa.string())])
        for batch in batches:
            done = []
            for key, conv_id, n, ids, path, words in zip(*(batch.column(c).to_pylist() for c in columns)):
                if held and held[0] == key:
                    held[2] += n
                    ends.update(b"," + ids)
                else:
                    if held:
                        done.append(finished())
                    held, ends = [key, conv_id, n, path, words], sha256(ids)
            yield record_batch(out, list(zip(*done)) or [[]] * 6)
        if held:
            yield record_batch(out, list(zip(finished())))

    joined = walks.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(
        join_ids, "key binary, conv_id long, n long, ids binary, path binary, words binary")
    return joined.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(
        unite, "key binary, conv_id long, n long, path binary, words binary, ends string")


class Node:
    """An opening of some conversations while its range is read."""

    __slots__ = ("key", "depth", "words", "conv_id", "n", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, key: bytes | None, depth: int, words: int) -> None:
        self.key, self.depth, self.words = key, depth, words  # only nodes of the skeleton have a key
        self.conv_id, self.ends = None, _NO_IDS
        self.n = self.children = self.leaves = self.saved = 0
        self.waiting: list[list] = []  # finished children, until this node's smallest conv_id is known

    def add(self, conv_id: int, n: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n += n


_NODES = pa.schema([
    ("key", pa.binary()), ("parent", pa.binary()), ("above", pa.list_(pa.binary())), ("words", pa.int64()),
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())])
_RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _close(branch: list[Node]) -> Iterator[list]:
    """Takes the last node off ``branch``, adds it to its parent, and yields the rows this completes."""
    node = branch.pop()
    parent = branch[-1] if branch else None
    row = [node.key, parent.key if parent else None, None, node.words, node.conv_id, node.depth, None, node.n]
    if node.key is None:
        node.saved += (node.n - 1) * node.words
        node.leaves = node.leaves or 1
        parent.children += 1
    else:
        row[2] = [above.key for above in branch]
    row += [node.children, node.leaves, node.saved, node.ends]
    for child in node.waiting:
        child[6] = node.conv_id
        yield child
    if parent:
        parent.add(node.conv_id, node.n)
        parent.leaves += node.leaves
        parent.saved += node.saved
    if node.key is None and parent.key is None:
        parent.waiting.append(row)
    else:
        yield row


def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of whole ranges of paths, which arrive in order; nodes with a ``key`` are shares."""
    branch: list[Node] = []
    before, current = b"", None
    for batch in batches:
        done: list[list] = []
        for at, common, conv_id, n, path, words, ends in zip(*(batch.column(c).to_pylist() for c in (
                "range", "common", "conv_id", "n", "path", "words", "ends"))):
            if at != current:
                while branch:
                    done.extend(_close(branch))
                branch, before, current = [Node(digest(b""), 0, 0)], b"", at
            same = shared_turns(before, path)
            while len(branch) > same + 1:
                done.extend(_close(branch))
            counts = np.frombuffer(words, "<i8")
            for depth in range(same + 1, len(counts) + 1):
                key = digest(path[:depth * _TURN]) if depth <= common else None
                branch.append(Node(key, depth, int(counts[depth - 1])))
            branch[-1].add(conv_id, n)
            branch[-1].ends = ends
            before = path
        yield record_batch(_NODES, list(zip(*done)) or [[]] * len(_NODES))
    done = []
    while branch:
        done.extend(_close(branch))
    yield record_batch(_NODES, list(zip(*done)) or [[]] * len(_NODES))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, paths_per_range: int = 100,
                most_ranges: int = 10_000, splitter_turns: int = 100) -> DataFrame:
    """One row per distinct opening (node) of the conversations in ``turns`` (conv_id, turn, role,
    text), from the empty one at depth 0 on: conv_id (the smallest that starts so), depth,
    parent_conv_id, n_convs, n_children, n_leaves (childless nodes from here down), saved_tokens (words
    that need no second pass if each node is read once) and ends_sha256 (of the ids that end here).

    Turns are ordered by ``turn``, null first, ties by role and text. Null roles and texts count as
    empty, rows without a conv_id as no conversation; repeated rows are turns of their own.
    ``conversations`` may add ids (conv_id) that have no turn. Without any conversation there is no node.

    There are about ``most_ranges`` ranges at most, and a splitter is cut after ``splitter_turns``
    turns, which bounds the skeleton to their product. A task holds the turns' digests of one
    conversation, 24 bytes each, and the nodes of one range."""
    distinct = saved(united(paths(turns, conversations)), "distinct-paths")
    every = max(paths_per_range, distinct.count() // most_ranges)
    splitters = sorted(bytes(r.path) for r in distinct.where(F.pmod(F.xxhash64("key"), F.lit(every)) == 0).select(
        F.substring("path", 1, splitter_turns * _TURN).alias("path")).distinct().collect())
    fields = pa.schema([("range", pa.int32()), ("common", pa.int32())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges, common = [], []
            for path in batch.column("path").to_pylist():
                at = bisect_right(splitters, path)
                ranges.append(at)
                # Of all splitters, one of the two neighbours shares most turns with the path.
                common.append(max((shared_turns(path, s) for s in splitters[max(0, at - 1):at + 1]), default=0))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, f.type) for c, f in zip((ranges, common), fields)), *batch.columns],
                names=["range", "common", *batch.schema.names])

    dealt = distinct.drop("key").mapInArrow(
        deal, "range int, common int, conv_id long, n long, path binary, words binary, ends string")
    nodes = saved(dealt.repartition("range").sortWithinPartitions("range", "path").mapInArrow(
        grow, "key binary, parent binary, above array<binary>, words long, conv_id long, depth long, parent_conv_id long, "
        "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"), "trie-nodes")

    total = lambda name: F.sum(name).alias(name)
    shares = saved(nodes.where("key is not null").groupBy("key").agg(
        F.any_value("parent").alias("parent"), F.any_value("above").alias("above"), F.any_value("words").alias("words"),
        F.min("conv_id").alias("conv_id"), F.any_value("depth").alias("depth"), *map(total, _RESULT[3:7]),
        # A node's conversations that end there are in one range only.
        F.coalesce(F.max(F.when(F.col("ends_sha256") != _NO_IDS, F.col("ends_sha256"))), F.lit(_NO_IDS)).alias("ends_sha256")),
        "skeleton-shares")
    # What the nodes of the skeleton themselves add to those above them.
    own = shares.join(shares.groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("inner")), "key", "left").withColumn(
        "n_children", F.col("n_children") + F.coalesce("inner", F.lit(0)))
    below = own.select(F.explode(F.concat("above", F.array("key"))).alias("key"), (F.col("n_children") == 0).cast("long").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("tokens")).groupBy("key").agg(total("leaf"), total("tokens"))
    skeleton = saved(own.join(below, "key").withColumns({
        "n_leaves": F.col("n_leaves") + F.col("leaf"), "saved_tokens": F.col("saved_tokens") + F.col("tokens")}).select(
        "key", "parent", *(c for c in _RESULT if c != "parent_conv_id")), "skeleton")
    # The skeleton's size is bounded, as said above.
    parents = F.broadcast(skeleton.select(F.col("key").alias("parent"), F.col("conv_id").alias("_above")))
    inner = skeleton.join(parents, "parent", "left").withColumn("parent_conv_id", F.col("_above"))
    outer = nodes.where("key is null").join(parents, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "_above"))
    return inner.select(*_RESULT).unionByName(outer.select(*_RESULT))
