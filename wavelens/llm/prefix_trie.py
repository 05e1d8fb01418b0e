"""The trie of conversations that begin with the same turns: what a cache of prefixes could save."""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavelens.llm.storage import stored

# Bytes that stand for one turn in a path: an MD5 digest and the length of its text.
TURN_BYTES = 20
SAMPLE_PER_SHARD = 16

# What a task knows of a node.  ``place`` numbers the skeleton's nodes within a shard; with a ``turn`` the
# row is such a node's share in this shard, without one a whole node, and ``place`` is its parent's.
NODE = ("shard int, place bigint, depth bigint, turn binary, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
        "n_children bigint, n_leaves bigint, saved_tokens bigint, ends string")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id`` and its turns as one binary path, ``TURN_BYTES`` each."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    code = F.concat(F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text)),
                    F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    rows = turns.select("conv_id", F.struct("turn", code.alias("code")).alias("step"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    steps = F.sort_array(F.collect_list("step"))
    return (rows.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
            .agg(F.unhex(F.array_join(steps["code"], "")).alias("path")))


def range_splitters(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """Keys (path, conv_id) that cut the sorted conversations into about equal shards.

    The id is part of the key, so copies of one conversation can fill several shards.  Keys come from
    a sample of ``SAMPLE_PER_SHARD`` conversations for each shard.
    """
    sample = paths.orderBy(F.xxhash64("conv_id"), "conv_id").limit(shards * SAMPLE_PER_SHARD).collect()
    keys = sorted((bytes(r.path), r.conv_id) for r in sample)
    return keys[SAMPLE_PER_SHARD::SAMPLE_PER_SHARD]


def shared_turns(a: bytes, b: bytes) -> int:
    """With how many equal turns two paths begin."""
    low, high = 0, min(len(a), len(b)) // TURN_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * TURN_BYTES:middle * TURN_BYTES] == b[low * TURN_BYTES:middle * TURN_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


@dataclass(slots=True)
class Node:
    """An open node of a depth-first walk, with the sums over what is finished below it."""

    turn: bytes
    place: int | None
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: list[str] = field(default_factory=list)
    waiting: list[dict] = field(default_factory=list)  # finished children, until this node's id is known

    def add_members(self, conv_id: int, n: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(conv_id, self.conv_id)
        self.n_convs += n

    def finished(self, depth: int, digest: str) -> dict:
        """The node's row, once nothing more can come below it."""
        text_bytes = int.from_bytes(self.turn[16:], "big")
        return {"depth": depth, "conv_id": self.conv_id, "n_convs": self.n_convs, "n_children": self.n_children,
                "n_leaves": self.n_leaves or 1, "saved_tokens": self.saved_tokens + (self.n_convs - 1) * text_bytes,
                "ends": digest}

    def add_child(self, row: dict) -> None:
        self.n_children += 1
        self.n_leaves += row["n_leaves"]
        self.saved_tokens += row["saved_tokens"]


@dataclass(slots=True)
class SkeletonNode(Node):
    """A node whose shares come from several shards, with the digest of the ids that end here."""

    shares: list[dict] = field(default_factory=list)
    digest: object = field(default_factory=hashlib.sha256)
    ended: bool = False

    def add_share(self, share: dict) -> None:
        self.add_members(share["conv_id"], share["n_convs"])
        self.n_children += share["n_children"]
        self.n_leaves += share["n_leaves"]
        self.saved_tokens += share["saved_tokens"]
        self.shares.append({"shard": share["shard"], "place": share["place"]})
        if share["ends"]:
            self.digest.update((("," if self.ended else "") + share["ends"]).encode())
            self.ended = True


class Shard:
    """Walks the sorted conversations of one shard.

    A node can reach into another shard only if it lies on the path of a splitter next to this one.  Of
    these skeleton nodes the shard gives its share, of all others the whole.
    """

    def __init__(self, number: int, splitters: list[tuple[bytes, int]]) -> None:
        self.number = number
        self.beside = [path for path, _ in splitters[max(number - 1, 0):number + 1]]
        self.open = [Node(b"", 0)]
        self.places = 1
        self.path = b""
        self.rows: list[dict] = []

    def add(self, path: bytes, conv_id: int) -> None:
        known = shared_turns(self.path, path)
        self.close(known)
        skeleton = max([shared_turns(path, other) for other in self.beside], default=0)
        for depth in range(known + 1, len(path) // TURN_BYTES + 1):
            on_skeleton = depth <= skeleton
            self.open.append(Node(path[(depth - 1) * TURN_BYTES:depth * TURN_BYTES], self.places if on_skeleton else None))
            self.places += on_skeleton
        self.open[-1].add_members(conv_id, 1)
        self.open[-1].ends.append(str(conv_id))
        self.path = path

    def close(self, depth: int) -> None:
        """Finishes all open nodes deeper than ``depth``; -1 finishes the root's share too."""
        while len(self.open) > depth + 1:
            node = self.open.pop()
            parent = self.open[-1] if self.open else None
            if parent:
                parent.add_members(node.conv_id, node.n_convs)
            ends = ",".join(node.ends)
            if node.place is not None:
                self.rows.append({"shard": self.number, "place": node.place, "depth": len(self.open), "turn": node.turn,
                                  "conv_id": node.conv_id, "n_convs": node.n_convs, "n_children": node.n_children,
                                  "n_leaves": node.n_leaves, "saved_tokens": node.saved_tokens, "ends": ends})
                continue
            row = node.finished(len(self.open), hashlib.sha256(ends.encode()).hexdigest())
            self.rows += [child | {"parent_conv_id": node.conv_id} for child in node.waiting]
            parent.add_child(row)
            if parent.place is None:
                parent.waiting.append(row)
            else:
                self.rows.append(row | {"shard": self.number, "place": parent.place})


def batch_of(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict.fromkeys(schema.names) | row for row in rows], schema=schema)


NODE_BATCH = pa.schema([("shard", pa.int32()), ("place", pa.int64()), ("depth", pa.int64()), ("turn", pa.binary()),
                        *((c, pa.int64()) for c in ("conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                                    "saved_tokens")), ("ends", pa.string())])


def join_skeleton(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the shares of the skeleton's nodes, which come by shard and place.

    Besides the nodes it gives a row with shard, place and ``conv_id`` for each share, from which other
    nodes learn their parent's id.
    """
    walk: list[SkeletonNode] = []
    rows: list[dict] = []

    def close(depth: int) -> None:
        while len(walk) > depth:
            node = walk.pop()
            row = node.finished(len(walk), node.digest.hexdigest())
            rows.extend(child | {"parent_conv_id": node.conv_id} for child in node.waiting)
            rows.extend(share | {"conv_id": node.conv_id} for share in node.shares)
            if walk:
                walk[-1].add_child(row)
                walk[-1].waiting.append(row)
            else:
                rows.append(row)

    for batch in batches:
        for share in batch.to_pylist():
            depth = share["depth"]
            if len(walk) <= depth or walk[depth].turn != share["turn"]:
                close(depth)
                walk.append(SkeletonNode(share["turn"], None))
            walk[depth].add_share(share)
        yield batch_of(rows, NODE_BATCH)
        rows.clear()
    close(0)
    yield batch_of(rows, NODE_BATCH)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of a conversation, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further ids that have no turns.
    A null role or text is an empty one; turns without a number come first, those with the same number in
    the order of their digests; rows without an id belong to no conversation.  A node stands for the
    first ``depth`` turns of its ``n_convs`` members and is named by the smallest one's id.  ``saved_tokens``
    counts the bytes of text that need not be read again, in the node and below it; ``ends_sha256``
    digests the ids of the conversations that end here.  No conversations give no nodes.

    Conversations are sorted by their paths over all tasks.  Each task finishes the nodes that lie within
    its shards.  The others, on the paths between shards, are added up in one task: at most two paths for
    each shard, and the ids of conversations that end there.
    """
    spark = turns.sparkSession
    paths = stored(conversation_paths(turns, conversations))
    splitters = range_splitters(paths, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shared = spark.sparkContext.broadcast(splitters)

    @F.arrow_udf("int")
    def shard_of(path: pa.Array, conv_id: pa.Array) -> pa.Array:
        return pa.array([bisect_right(shared.value, key) for key in zip(path.to_pylist(), conv_id.to_pylist(), strict=True)],
                        pa.int32())

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            for number, path, conv_id in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if shard is None or shard.number != number:
                    if shard:
                        shard.close(-1)
                        yield batch_of(shard.rows, NODE_BATCH)
                    shard = Shard(number, shared.value)
                shard.add(path, conv_id)
            yield batch_of(shard.rows, NODE_BATCH)
            shard.rows.clear()
        if shard:
            shard.close(-1)
            yield batch_of(shard.rows, NODE_BATCH)

    found = stored(paths.select(shard_of("path", "conv_id").alias("shard"), "path", "conv_id").repartition("shard")
                   .sortWithinPartitions("shard", "path", "conv_id").mapInArrow(walk, NODE))
    skeleton = stored(found.where("turn IS NOT NULL").repartition(1).sortWithinPartitions("shard", "place")
                      .mapInArrow(join_skeleton, NODE))
    parents = F.broadcast(skeleton.where("shard IS NOT NULL").select("shard", "place", F.col("conv_id").alias("above")))

    def nodes(rows: DataFrame, parent: Column) -> DataFrame:
        return rows.select("conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
                           "saved_tokens", F.col("ends").alias("ends_sha256"))

    inner = found.where("turn IS NULL").join(parents, ["shard", "place"], "left")
    return (nodes(inner, F.coalesce("parent_conv_id", "above"))
            .unionByName(nodes(skeleton.where("shard IS NULL"), F.col("parent_conv_id"))))
