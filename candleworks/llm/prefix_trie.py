"""Conversations that begin alike, merged into a trie of shared turns.

A prefix of a conversation is known by a chained hash of its turns.  Each task
inserts its conversations, batch by batch, into a z-fast trie: only nodes where
conversations part or end are held, in a hash table under their handle, the
prefix whose depth is divisible by the highest power of two on the node's edge.
A binary search over such depths finds the node where a conversation leaves the
trie in a few look-ups, however long it is.  The edges are then expanded to one
row per prefix, and Spark merges the rows of all tasks.

Sums over subtrees need no walk through the trie: every prefix belongs to its
conversation of smallest id, whose own prefixes form the end of its path.  What
a conversation owns is counted at each prefix above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.llm.texts import as_list, stored

ROOT = bytes(16)
#: Turns whose prefixes one trie holds before its edges are expanded.
BATCH_TURNS = 1 << 19
#: Ids whose texts are joined in one piece before a node's pieces are hashed in turn.
IDS_IN_PIECE = 1024
_NODES = "prefix binary, parent binary, depth long, size long, n_convs long, conv_id long"


def handle_depth(low: int, high: int) -> int:
    """The depth above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & -(1 << ((low ^ high).bit_length() - 1))


class Node:
    """All prefixes of ``path`` deeper than ``low``, down to ``high``, held as one."""

    __slots__ = ("path", "sizes", "low", "high", "up", "count", "first")

    def __init__(self, path: list[bytes], sizes: list[int], low: int, high: int, up: Node | None):
        self.path, self.sizes, self.low, self.high, self.up = path, sizes, low, high, up
        self.count, self.first = 0, None


class ZFastTrie:
    """Counts conversations, given as lists of prefix hashes from the root on."""

    def __init__(self) -> None:
        self.root = Node([ROOT], [0], -1, 0, None)
        self.handles: dict[bytes, Node] = {}
        self.entries: dict[bytes, Node] = {}
        self.nodes = [self.root]

    def exit_node(self, path: list[bytes]) -> Node:
        """The deepest node that ``path`` passes or ends in."""
        best, low, high = self.root, 0, len(path) - 1
        while low < high:
            depth = handle_depth(low, high)
            node = self.handles.get(path[depth])
            if node is None:
                high = depth - 1
            elif node.high < len(path) and path[node.high] == node.path[node.high]:
                best, low = node, node.high
            else:
                return node
        if best.high + 1 < len(path):  # the path may enter an edge and leave it before its handle
            return self.entries.get(path[best.high + 1], best)
        return best

    def insert(self, conv_id: int, path: list[bytes], sizes: list[int]) -> None:
        node, end = self.exit_node(path), len(path) - 1
        low, high = node.low, min(node.high, end)
        if node is not self.root:
            while low < high:  # the last depth that both share
                middle = (low + high + 1) // 2
                low, high = (middle, high) if path[middle] == node.path[middle] else (low, middle - 1)
            if low < node.high:
                node = self._cut(node, low)
        if node.high < end:
            node = self._hang(Node(path, sizes, node.high, end, node))
        node.count += 1
        node.first = conv_id if node.first is None else min(node.first, conv_id)

    def _hang(self, node: Node) -> Node:
        self.nodes.append(node)
        self._enter(node)
        return node

    def _enter(self, node: Node) -> None:
        self.handles[node.path[handle_depth(node.low, node.high)]] = node
        self.entries[node.path[node.low + 1]] = node

    def _cut(self, node: Node, depth: int) -> Node:
        """Split the edge of ``node``; the upper part, down to ``depth``, is a new node."""
        del self.handles[node.path[handle_depth(node.low, node.high)]]
        upper = Node(node.path, node.sizes, node.low, depth, node.up)
        node.low, node.up = depth, upper
        self._enter(node)
        return self._hang(upper)

    def expanded(self) -> Iterator[tuple[bytes, bytes | None, int, int, int, int]]:
        """One row per prefix: itself, its parent, depth, size of the last turn, conversations, smallest id."""
        for node in sorted(self.nodes, key=lambda n: n.high, reverse=True):
            if node.first is None:
                continue
            if (up := node.up) is not None:
                up.count += node.count
                up.first = node.first if up.first is None else min(up.first, node.first)
            for depth in range(node.low + 1, node.high + 1):
                parent = node.path[depth - 1] if depth else None
                yield node.path[depth], parent, depth, node.sizes[depth], node.count, node.first


def conversation_paths(turns: DataFrame, turnless: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): per conversation the hashes of its prefixes and the bytes of their last texts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat_ws(":", F.octet_length(role), role, text).cast("binary")))
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.struct(F.col("turn"), digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("turn"),
    )
    if turnless is not None:
        rows = rows.unionByName(turnless.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    sorted_turns = F.array_sort(F.collect_list("turn"), lambda a, b: _earlier(a, b))
    convs = rows.where("conv_id is not null").groupBy("conv_id").agg(sorted_turns.alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, sizes = [], []
            for digests, own in zip(batch["digests"], batch["sizes"]):
                path = [ROOT]
                for digest in digests.as_py():
                    path.append(blake2b(path[-1] + digest, digest_size=16).digest())
                paths.append(path)
                sizes.append([0, *own.as_py()])
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(paths, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))],
                ["conv_id", "path", "sizes"],
            )

    parts = convs.select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.size").alias("sizes"))
    return parts.mapInArrow(run, "conv_id long, path array<binary>, sizes array<long>")


def _earlier(a, b):
    """Compares turns by number, those without one first, then by content."""
    parts = [F.when(a["turn"].isNull() & b["turn"].isNotNull(), -1).when(a["turn"].isNotNull() & b["turn"].isNull(), 1)]
    parts += [F.when(a[c] < b[c], -1).when(a[c] > b[c], 1) for c in ("turn", "digest")]
    return F.coalesce(*parts, F.lit(0))


def _trie_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie, held = ZFastTrie(), 0
    names = ["prefix", "parent", "depth", "size", "n_convs", "conv_id"]
    kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 4]

    def rows() -> Iterator[pa.RecordBatch]:
        part: list[tuple] = []
        for row in trie.expanded():
            part.append(row)
            if len(part) == 1 << 15:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*part), kinds)], names)
                part = []
        if part:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*part), kinds)], names)

    for batch in batches:
        for conv_id, path, sizes in zip(as_list(batch["conv_id"]), batch["path"], batch["sizes"]):
            trie.insert(conv_id, path.as_py(), sizes.as_py())
            held += len(path)
            if held >= BATCH_TURNS:
                yield from rows()
                trie, held = ZFastTrie(), 0
    yield from rows()


def _end_hashes(paths: DataFrame) -> DataFrame:
    """(prefix, ends_sha256): the hash of the ids that end at a prefix, ascending and joined by commas.

    The ids are joined in pieces by ranges of ids, so that a node where very
    many conversations end is hashed from few rows, one piece at a time.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = (
        paths.select(F.element_at("path", -1).alias("prefix"), "conv_id")
        .groupBy("prefix", F.floor(F.col("conv_id") / IDS_IN_PIECE).alias("piece"))
        .agg(ids.alias("ids"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            found = []
            for prefix, ids in zip(as_list(batch["prefix"]), as_list(batch["ids"])):
                if prefix == now:
                    digest.update(b"," + ids.encode())
                    continue
                if now is not None:
                    found.append((now, digest.hexdigest()))
                now, digest = prefix, hashlib.sha256(ids.encode())
            if found:
                yield _hash_rows(found)
        if now is not None:
            yield _hash_rows([(now, digest.hexdigest())])

    ordered = pieces.repartition("prefix").sortWithinPartitions("prefix", "piece")
    return ordered.select("prefix", "ids").mapInArrow(run, "prefix binary, ends_sha256 string")


def _hash_rows(found: list[tuple[bytes, str]]) -> pa.RecordBatch:
    prefixes, hashes = zip(*found)
    return pa.RecordBatch.from_arrays([pa.array(prefixes, pa.binary()), pa.array(hashes)], ["prefix", "ends_sha256"])


def prefix_nodes(turns: DataFrame, turnless: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    A conversation is its (role, text) in the order of ``turn``, null turns
    first; null roles and texts count as empty, rows without conv_id are left
    out.  ``turnless`` may name conversations (conv_id) without any turn.  A
    row has

    - ``conv_id``, the smallest id that begins so, ``depth``, the number of
      turns, and ``parent_conv_id``, the smallest id of the beginning one turn
      shorter (null at the root);
    - ``n_convs`` that begin so, ``n_children`` one turn longer, and
      ``n_leaves``, the beginnings below, or itself, that nothing continues;
    - ``saved_tokens``: bytes of text that need not be stored or computed
      again, because conversations share the turns from here on;
    - ``ends_sha256``: the hash of the ids that end here.

    Without conversations there are no rows.  Memory grows with the longest
    conversation, by some 100 bytes for each turn.
    """
    paths = stored(conversation_paths(turns, turnless))
    same = ["prefix", "parent", "depth", "size"]
    nodes = stored(
        paths.mapInArrow(_trie_rows, _NODES)
        .groupBy(*same)
        .agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    )
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("prefix")).agg(F.count("*").alias("n_children"))
    owner = Window.partitionBy("conv_id")
    below = owner.orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    owned = stored(
        nodes.join(children, "prefix", "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumn("own_saved", F.sum((F.col("n_convs") - 1) * F.col("size")).over(below))
        .withColumn("own_leaves", F.sum((F.col("n_children") == 0).cast("long")).over(below))
        .withColumn("top", F.min("depth").over(owner))
    )
    tops = owned.where("depth = top and depth > 0").select("conv_id", "top", "own_saved", "own_leaves")
    above = (
        tops.join(paths.select("conv_id", "path"), "conv_id")
        .select(F.explode(F.expr("slice(path, 1, int(top))")).alias("prefix"), "own_saved", "own_leaves")
        .groupBy("prefix")
        .agg(F.sum("own_saved").alias("more_saved"), F.sum("own_leaves").alias("more_leaves"))
    )
    smallest = owned.where("depth = 0").select(F.col("conv_id").alias("root_conv_id"))  # one row
    branches = owned.where("depth = top and depth > 1").select("prefix", "parent")
    parents = branches.join(
        nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("branch_conv_id")), "parent"
    ).drop("parent")
    parent = (
        F.when(F.col("depth") > F.col("top"), F.col("conv_id"))
        .when(F.col("depth") == 1, F.col("root_conv_id"))
        .otherwise(F.col("branch_conv_id"))
    )
    return (
        owned.join(above, "prefix", "left")
        .join(_end_hashes(paths), "prefix", "left")
        .join(parents, "prefix", "left")
        .crossJoin(F.broadcast(smallest))
        .select(
            "conv_id",
            "depth",
            parent.alias("parent_conv_id"),
            "n_convs",
            "n_children",
            (F.col("own_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("own_saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
        )
    )
