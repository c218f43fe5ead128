"""The tree of shared beginnings of conversations, with totals for every node.

Conversations that start with the same turns share the work of reading them, so
it pays to know how many share which beginning.  A conversation's path is the
row of its turns' digests; a node of the tree is a row of turns that some path
begins with.

1. A sample of the paths gives splitters, which cut the sorted paths into shards
   of about equal size.  Splitters hold the conversation's id too, so many copies
   of one conversation spread over several shards.
2. A node whose paths lie in more than one shard is a beginning of a splitter.
   These few nodes are the skeleton, which every task knows.
3. Each shard reads its paths in order, holds only the nodes of the current path
   and finishes all nodes but those of the skeleton, for which it gives partial
   totals.
4. The partial totals are added up, and the skeleton is closed from its deepest
   nodes to the root.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsmith.llm.mixing import word_count
from jobsmith.llm.tables import Steps

#: Bytes of a turn's digest, and of a node's.
STEP = 16
#: Sampled paths per shard, from which the splitters are taken.
SAMPLED = 20
#: Nodes that a task gives out at once.
ROWS = 10_000

_NO_ID = -(1 << 63)  # sorts a conversation without an id first, as Spark does

_NODE = pa.schema(
    [
        ("node_id", pa.binary()),
        ("parent_id", pa.binary()),
        ("depth", pa.int64()),
        ("shared", pa.bool_()),
        ("parent_shared", pa.bool_()),
        ("words", pa.int64()),
        ("conv_id", pa.int64()),
        ("n_convs", pa.int64()),
        ("n_children", pa.int64()),
        ("n_leaves", pa.int64()),
        ("saved_tokens", pa.int64()),
    ]
)
_NODE_SQL = (
    "node_id binary, parent_id binary, depth long, shared boolean, parent_shared boolean, words long, conv_id long,"
    "n_convs long, n_children long, n_leaves long, saved_tokens long"
)


def _digest(data: Column) -> Column:
    return F.unhex(F.left(F.sha2(data, 256), F.lit(2 * STEP)))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words): per conversation the digests of its turns in a row, and the words of each turn's text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    step = F.left(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256), F.lit(2 * STEP))
    in_order = F.sort_array(F.collect_list(F.struct("turn", step.alias("step"), word_count(text).alias("words"))))
    paths = (
        turns.groupBy("conv_id")
        .agg(in_order.alias("t"))
        .select("conv_id", F.unhex(F.array_join("t.step", "")).alias("path"), F.col("t.words").alias("words"))
    )
    if conversations is None:
        return paths
    ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
    nothing = F.array().cast("array<bigint>")
    return ids.join(paths, ids["_id"].eqNullSafe(paths["conv_id"]), "left").select(
        F.col("_id").alias("conv_id"), F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("words", nothing).alias("words")
    )


def _splitters(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """Up to ``shards - 1`` (path, conv_id) that cut the sorted paths into even parts."""
    drawn = paths.select("path", "conv_id").orderBy(F.xxhash64("conv_id", "path")).limit(SAMPLED * shards).collect()
    keys = sorted((bytes(r["path"]), _NO_ID if r["conv_id"] is None else r["conv_id"]) for r in drawn)
    return sorted({keys[len(keys) * k // shards] for k in range(1, shards)}) if keys else []


@dataclass(slots=True)
class _Open:
    """A node of the current path; its totals cover what has been read of it."""

    hashed: object
    words: int
    shared: bool
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0

    def name(self) -> bytes:
        return self.hashed.digest()[:STEP]

    def count(self, conv_id: int | None, n: int) -> None:
        self.n_convs += n
        if self.conv_id is None or (conv_id is not None and conv_id < self.conv_id):
            self.conv_id = conv_id

    def finish(self) -> None:
        self.n_leaves = self.n_leaves or 1
        self.saved += (self.n_convs - 1) * self.words

    def take(self, child: _Open) -> None:
        self.count(child.conv_id, child.n_convs)
        self.n_children += 1
        self.n_leaves += child.n_leaves
        self.saved += child.saved


def _shared_turns(one: bytes, other: bytes) -> int:
    """How many turns both paths begin with, by binary search."""
    low, high = 0, min(len(one), len(other)) // STEP
    while low < high:
        middle = (low + high + 1) // 2
        if one[low * STEP : middle * STEP] == other[low * STEP : middle * STEP]:
            low = middle
        else:
            high = middle - 1
    return low


def _nodes_of_shard(skeleton: frozenset[bytes]):
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, stack, out = b"", [], []

        def close() -> None:
            node = stack.pop()
            parent = stack[-1] if stack else None
            if not node.shared:
                node.finish()
                parent.take(node)
            above = (parent.name(), len(stack), node.shared, parent.shared) if parent else (None, 0, node.shared, True)
            totals = node.words, node.conv_id, node.n_convs, node.n_children, node.n_leaves, node.saved
            out.append((node.name(), *above, *totals))

        def give() -> pa.RecordBatch:
            columns = [pa.array(column, kind) for column, kind in zip(zip(*out), _NODE.types)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, schema=_NODE)

        for batch in batches:
            for conv_id, steps, words in zip(batch["conv_id"].to_pylist(), batch["path"].to_pylist(), batch["words"]):
                if not stack:
                    stack.append(_Open(hashlib.sha256(), 0, True))
                common = _shared_turns(path, steps)
                while len(stack) - 1 > common:
                    close()
                if len(steps) > common * STEP:
                    words = words.as_py()
                    for depth in range(common, len(steps) // STEP):
                        hashed = stack[-1].hashed.copy()
                        hashed.update(steps[depth * STEP : (depth + 1) * STEP])
                        stack.append(_Open(hashed, words[depth], hashed.digest()[:STEP] in skeleton))
                stack[-1].count(conv_id, 1)
                path = steps
                if len(out) >= ROWS:
                    yield give()
        while stack:
            close()
        if out:
            yield give()

    return walk


def _close_skeleton(partial: DataFrame) -> list[tuple]:
    """The skeleton's nodes with whole totals: at most one path for each shard."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    rows = partial.groupBy("node_id", "parent_id", "depth", "words").agg(F.min("conv_id").alias("conv_id"), *sums).collect()
    nodes = {}
    for r in rows:
        node = _Open(None, r["words"], True, r["conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"])
        nodes[bytes(r["node_id"])] = node, r["depth"], r["parent_id"] and bytes(r["parent_id"])
    for node, _, parent in sorted(nodes.values(), key=lambda n: -n[1]):
        node.finish()
        if parent:
            nodes[parent][0].take(node)
    return [
        (bytearray(name), depth, node.conv_id, nodes[parent][0].conv_id if parent else None)
        + (node.n_convs, node.n_children, node.n_leaves, node.saved)
        for name, (node, depth, parent) in nodes.items()
    ]


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes``: one row per node; ``ends``: (conv_id, node_id), the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shards: int | None = None) -> PrefixTrie:
    """The tree of beginnings of conversations given as rows (conv_id, turn, role, text).

    A node has ``node_id`` (a digest of its turns), ``depth`` in turns, the least
    ``conv_id`` of its conversations and of its parent's (``parent_conv_id``, null
    for the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes below it, or
    itself, without a child) and ``saved_tokens``: the words that need no second
    reading, which are its last text's words times the conversations after the
    first, summed over it and all nodes below.

    Turns are ordered by ``turn``, nulls first, and equal ones by a digest.  Null
    roles and texts count as empty; rows without a conv_id form one conversation.
    Ids in ``conversations`` (conv_id) that have no turns end at the root.  An
    empty table has no nodes.  A conversation's path, 24 bytes a turn, is one row.
    """
    keep = Steps(turns, "prefix_trie")
    paths = keep(conversation_paths(turns, conversations))
    shards = shards or int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splitters = _splitters(paths, shards)
    skeleton = frozenset(
        hashlib.sha256(path[:end]).digest()[:STEP] for path, _ in splitters for end in range(0, len(path) + 1, STEP)
    )

    @F.arrow_udf("int")
    def shard(path: pa.Array, conv_id: pa.Array) -> pa.Array:
        keys = zip(path.to_pylist(), conv_id.fill_null(_NO_ID).to_pylist())
        return pa.array([bisect_right(splitters, key) for key in keys], pa.int32())

    found = keep(
        paths.withColumn("shard", shard("path", "conv_id"))
        .repartitionById(shards, F.col("shard"))
        .drop("shard")
        .sortWithinPartitions("path", "conv_id")
        .mapInArrow(_nodes_of_shard(skeleton), _NODE_SQL)
    )
    columns = ["node_id", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    kinds = "node_id binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    trunk = paths.sparkSession.createDataFrame(_close_skeleton(found.filter("shared")), kinds)
    own = found.filter("not shared")

    def parents(nodes: DataFrame) -> DataFrame:
        return nodes.select(F.col("node_id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id"))

    boughs = own.filter("parent_shared").join(F.broadcast(parents(trunk)), "parent_id").select(columns)
    twigs = own.filter("not parent_shared").join(parents(own.filter("n_children > 0")), "parent_id").select(columns)
    return PrefixTrie(trunk.union(boughs).union(twigs), paths.select("conv_id", _digest(F.col("path")).alias("node_id")))


def _listed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("node_id", pa.binary()), ("ends_sha256", pa.string())])
    node, hashed, comma = None, None, b""
    for batch in batches:
        out = []
        for name, conv_id in zip(batch["node_id"].to_pylist(), batch["conv_id"].to_pylist()):
            if name != node:
                if node is not None:
                    out.append((node, hashed.hexdigest()))
                node, hashed, comma = name, hashlib.sha256(), b""
            if conv_id is not None:
                hashed.update(comma + b"%d" % conv_id)
                comma = b","
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([hashed.hexdigest()])], schema=schema)


def digest_ends(ends: DataFrame) -> DataFrame:
    """(node_id, ends_sha256): the digest of the ids that end at a node, ascending and joined by commas.

    A digest reads its input in order, so a node's ids pass through one task, but
    they are hashed as they come and never held together.
    """
    return (
        ends.repartition("node_id")
        .sortWithinPartitions("node_id", "conv_id")
        .mapInArrow(_listed_ids, "node_id binary, ends_sha256 string")
    )
