"""The tree of prefixes that conversations share.

Every turn gets an id of fixed width, and a conversation is the byte string of its ids.
Tasks put these keys into adaptive radix trees, a block at a time, and emit a row at each
byte depth that ends a turn.  Rows of different blocks for one prefix add up, so a first
turn that most conversations share costs one row a block.

What a node sums over its subtree adds up over conversations too, once each node belongs
to its smallest member: the members of a node other than its owner are the ones that could
reuse its text, and a leaf is counted by its owner.  A second pass over the keys therefore
finds the sums without following the tree from node to node.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import save

#: Bytes of a turn id, all numbers big-endian: the length of its text, then a digest.
LENGTH_BYTES, WIDTH = 4, 16
#: Bytes of keys in one tree, and rows returned at once.
BLOCK_BYTES, ROWS_AT_ONCE = 32_000_000, 20_000
#: Conversation ids that are written into one string.
IDS_AT_ONCE = 100_000
NODE_ROWS = ("node binary, parent binary, depth int, conv_id long, n_convs long, n_leaves long, saved_tokens long, "
             "ends array<long>")


class Node:
    """A node of an adaptive radix tree.

    It ends at byte ``end`` of ``key``, any key below it, and the bytes since its parent's end
    are its compressed path.  Children are found by their first byte: up to 16 in a string of
    these bytes, up to 48 through an index of 256 bytes, and beyond that in a table.
    """

    __slots__ = ("children", "ends", "end", "index", "key", "n_convs", "n_leaves", "saved", "smallest")

    def __init__(self, key: bytes, end: int) -> None:
        self.key, self.end = key, end
        self.index, self.children = bytearray(), []
        self.ends: list[int] = []
        self.n_convs = self.n_leaves = 0
        self.smallest, self.saved = float("inf"), [0]

    def find(self, byte: int) -> int:
        """Position of the child for a byte, or -1."""
        if len(self.children) <= 16:
            return self.index.find(byte)
        if len(self.children) <= 48:
            return self.index[byte] - 1
        return byte if self.children[byte] else -1

    def adopt(self, byte: int, child: Node) -> None:
        """Add a child for a new byte, in the next larger layout where this one is full."""
        count = len(self.children)
        if count == 16:
            small, self.index = self.index, bytearray(256)
            for place, known in enumerate(small, 1):
                self.index[known] = place
        elif count == 48:
            self.children = [self.children[place - 1] if place else None for place in self.index]
        if count < 16:
            self.index.append(byte)
        elif count < 48:
            self.index[byte] = count + 1
        else:
            self.children[byte] = child
            return
        self.children.append(child)


class Tree:
    """An adaptive radix tree over keys that may begin with each other."""

    def __init__(self) -> None:
        self.root = Node(b"", 0)

    def add(self, key: bytes) -> Node:
        """The node at which a key ends."""
        node = self.root
        while node.end < len(key):
            start, place = node.end, node.find(key[node.end])
            if place < 0:
                child = Node(key, len(key))
                node.adopt(key[start], child)
                return child
            child = node.children[place]
            end = min(child.end, len(key))
            if key[start:end] != child.key[start:end]:
                differ = int.from_bytes(key[start:end]) ^ int.from_bytes(child.key[start:end])
                end -= (differ.bit_length() + 7) // 8
            if end < child.end:  # cut the path where the keys part
                upper = Node(key, end)
                upper.adopt(child.key[end], child)
                node.children[place] = child = upper
            node = child
        return node

    def rows(self) -> Iterator[tuple]:
        """One row of ``NODE_ROWS`` for every prefix of whole turns, the root first."""
        order = [(self.root, 0)]
        for node, _ in order:
            order += [(child, node.end) for child in node.children if child]
        for node, start in reversed(order):
            below = 0
            for child in filter(None, node.children):
                node.n_convs += child.n_convs
                node.n_leaves += child.n_leaves
                node.smallest = min(node.smallest, child.smallest)
                below += child.saved[-1]
            node.saved = [below]
            for turn in range(node.end // WIDTH * WIDTH - WIDTH, start // WIDTH * WIDTH - 1, -WIDTH):
                below += node.n_convs * int.from_bytes(node.key[turn:turn + LENGTH_BYTES])
                node.saved.append(below)
        names = {id(self.root): bytes(WIDTH)}
        yield (names[id(self.root)], None, 0, self.root.smallest, self.root.n_convs, self.root.n_leaves,
               self.root.saved[0], self.root.ends)
        for node, _ in order:
            for child in filter(None, node.children):
                name, depth = names[id(node)], node.end // WIDTH
                for saved in reversed(child.saved[1:]):
                    turn = child.key[depth * WIDTH:(depth + 1) * WIDTH]
                    parent, name, depth = name, blake2b(name + turn, digest_size=WIDTH).digest(), depth + 1
                    yield (name, parent, depth, child.smallest, child.n_convs, child.n_leaves, saved,
                           child.ends if depth * WIDTH == child.end else [])
                names[id(child)] = name


def _tree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the trees over rows of ``key``, ``conv_id``, ``n_convs`` and ``n_leaves``."""
    schema = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int32()), ("conv_id", pa.int64()),
                        ("n_convs", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
                        ("ends", pa.list_(pa.int64()))])

    def emitted(tree: Tree) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in tree.rows():
            rows.append(row)
            if len(rows) == ROWS_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    tree, size = Tree(), 0
    for batch in batches:
        for key, conv_id, n_convs, n_leaves in zip(*(column.to_pylist() for column in batch.columns)):
            node = tree.add(key)
            node.n_convs += n_convs
            node.n_leaves += n_leaves
            node.smallest = min(node.smallest, conv_id)
            node.ends.append(conv_id)
            size += len(key) + WIDTH
            if size >= BLOCK_BYTES:
                yield from emitted(tree)
                tree, size = Tree(), 0
    if size:
        yield from emitted(tree)


def _listed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the id strings of every node, which follow each other in order."""
    last, digest = None, None
    for frame in frames:
        done = []
        for node, ids in zip(frame["node"], frame["ids"]):
            if node == last:
                digest.update(b",")
            else:
                if digest:
                    done.append((last, digest.hexdigest()))
                last, digest = node, sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(last, digest.hexdigest())], columns=["node", "ends_sha256"])


def turn_id(role: Column, text: Column) -> Column:
    """The id of a turn; a null role or text is empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.unhex(F.md5(F.concat_ws("\n", F.length(role), role, text)))
    return F.concat(F.unhex(F.lpad(F.hex(F.length(text)), 2 * LENGTH_BYTES, "0")),
                    F.substring(digest, 1, WIDTH - LENGTH_BYTES))


def turn_sequences(rows: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, the ids of its turns in order.

    ``rows`` holds ``conv_id``, ``turn``, ``role`` and ``text``.  A null turn comes first; turns
    with equal numbers are ordered by their ids, so the shorter text comes first.  Repeated rows
    stay, and rows without a ``conv_id`` belong to no conversation.  Only ids are gathered, 16
    bytes a turn.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", turn_id(F.col("role"), F.col("text")).alias("id"))))
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(turns["id"].alias("turns"))


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row per prefix that any conversation begins with, the empty one included.

    ``sequences`` holds ``conv_id``, each once, and ``turns`` as ``turn_sequences`` returns them;
    null or no turns make a conversation that ends at the root.  No conversations give no rows.
    Columns: ``node``, a digest of the prefix; ``conv_id``, its smallest member; ``depth``;
    ``parent_conv_id``; ``n_convs``; ``n_children``; of the subtree, ``n_leaves`` and
    ``saved_tokens``, the characters that members other than the first would repeat; and
    ``ends_sha256`` of the members that end there, in ascending order.
    """
    keys = save(sequences.select("conv_id", F.coalesce(F.array_join(F.transform("turns", F.hex), ""), F.lit("")).alias("key"))
                .withColumn("key", F.unhex("key")), "conversation-keys")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    found = save(keys.select("key", "conv_id", one.alias("n_convs"), none.alias("n_leaves")).mapInArrow(_tree_rows, NODE_ROWS),
                 "prefix-parts")
    nodes = save(found.groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"),
                                           F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")), "prefixes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"])

    # A conversation owns the nodes from some depth on, and the leaf if the last one has no child.
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("first"), (F.max_by("n_children", "depth") == 0).alias("leaf"))
    shared = F.expr(f"substring(key, 1, (first - 1) * {WIDTH})")
    reuse = keys.join(owned, "conv_id", "left").select("conv_id", F.inline(F.array(
        F.struct(F.when(F.col("first").isNull(), F.col("key")).when(F.col("first") > 0, shared).alias("key"),
                 one.alias("n_convs"), none.alias("n_leaves")),
        F.struct(F.when(F.col("leaf"), F.col("key")).alias("key"), none.alias("n_convs"), one.alias("n_leaves")))))
    sums = reuse.where("key IS NOT NULL").select("key", "conv_id", "n_convs", "n_leaves").mapInArrow(_tree_rows, NODE_ROWS)
    sums = sums.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    ends = found.select("node", F.explode("ends").alias("id")).groupBy("node", F.expr(f"id div {IDS_AT_ONCE}").alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",").alias("ids"))
    ends = ends.repartition("node").sortWithinPartitions("node", "part").select("node", "ids").mapInPandas(
        _listed, "node binary, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, "node", "left").join(ends, "node", "left").join(parents, "parent", "left").select(
        "node", "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
