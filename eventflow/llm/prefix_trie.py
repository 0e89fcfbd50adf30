"""A trie of conversations: which opening turns do they share, and how much would storing them once save?

A node is a sequence of turns with which one or more conversations begin.
Each task gathers its conversations in a z-fast trie. Turns in a row without
a branch are one compacted node there, hashed at the depth among them that is
divisible by the highest power of two. A binary search over such depths
finds where a new conversation leaves the trie in a few lookups, however
long it is. Compacted nodes are then expanded to one row for each depth, and
Spark adds up what the tasks found; so an opening that all conversations
share is a few rows per task, not one per conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.shared import saved
from eventflow.llm.words import mixed, sums

#: Turns held by a task's trie before it is emptied; bounds its memory.
HELD = 200_000
#: Ids that are joined to one text before they are hashed; bounds the size of a row.
JOINED = 10_000
#: Bytes in the name of a sequence of turns, and the name of the one without turns.
NAME = 16
ROOT = bytes(NAME)
#: Stands for a null id, before all others.
NO_ID = -(2**63)


class Node:
    """A compacted node: the turns of ``names`` beyond its parent, up to ``depth``.

    ``count`` and ``least`` sum up the conversations that end here.
    """

    __slots__ = ("parent", "depth", "names", "words", "below", "ends", "count", "least")

    def __init__(self, parent: Node | None, depth: int, names: list[bytes], words: list[int]):
        self.parent, self.depth, self.names, self.words = parent, depth, names, words
        self.below: dict[bytes, Node] = {}
        self.ends, self.count, self.least = 0, 0, None

    def handle(self) -> bytes:
        return self.names[fattest(self.parent.depth, self.depth)]


def fattest(above: int, depth: int) -> int:
    """The number in above + 1 .. depth that is divisible by the highest power of two."""
    return depth & -1 << (above ^ depth).bit_length() - 1


def lesser(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


class ZFastTrie:
    """Sequences given by the names of all their beginnings, the empty one first."""

    def __init__(self):
        self.root = Node(None, 0, [ROOT], [0])
        self.handles: dict[bytes, Node] = {}
        self.held = 0

    def exit_node(self, names: list[bytes]) -> Node:
        """The node in which a sequence leaves the trie, or at whose end."""
        node, low, high = self.root, 0, len(names) - 1
        while low < high:
            at = fattest(low, high)
            found = self.handles.get(names[at])
            if found is None:
                high = at - 1
            else:
                node, low = found, found.depth
        if node.depth < len(names) - 1 and node.names[node.depth] == names[node.depth]:
            return node.below.get(names[node.depth + 1], node)
        return node

    def insert(self, names: list[bytes], words: list[int], count: int, least: int) -> None:
        """Add a sequence with the words of each turn, and what is known of its conversation."""
        node, length = self.exit_node(names), len(names) - 1
        shared, high = node.parent.depth if node.parent else 0, min(node.depth, length)
        while shared < high:
            middle = (shared + high + 1) // 2
            if node.names[middle] == names[middle]:
                shared = middle
            else:
                high = middle - 1
        if shared < node.depth:
            node = self._split(node, shared)
        if shared < length:
            leaf = node.below[names[shared + 1]] = Node(node, length, names, words)
            self.handles[leaf.handle()] = node = leaf
            self.held += length
        self.held += 1
        node.ends += 1
        node.count += count
        node.least = lesser(node.least, least)

    def _split(self, node: Node, depth: int) -> Node:
        """Part a node at ``depth``; returns the upper half, which takes its place."""
        del self.handles[node.handle()]
        upper = Node(node.parent, depth, node.names, node.words)
        node.parent.below[node.names[node.parent.depth + 1]] = upper
        upper.below[node.names[depth + 1]] = node
        node.parent = upper
        self.handles[upper.handle()], self.handles[node.handle()] = upper, node
        return upper

    def expanded(self, times: Callable[[int, int, int], int]) -> Iterator[tuple]:
        """One row for each depth of each node: name, name above, depth, words, conversations, ends, count, least, total.

        All but the first four sum up the whole subtree; ``total`` adds the words of each row in
        it, as often as ``times`` tells from its conversations, least and depth.
        """
        order = [self.root]
        for node in order:
            order.extend(node.below.values())
        sums_of: dict[int, tuple[int, int]] = {}
        for node in reversed(order):
            convs, total = node.ends, 0
            for child in node.below.values():
                n, below = sums_of.pop(id(child))
                convs, total, node.count = convs + n, total + below, node.count + child.count
                node.least = lesser(node.least, child.least)
            ends = node.ends
            for depth in range(node.depth, node.parent.depth if node.parent else -1, -1):
                total += times(convs, node.least, depth) * node.words[depth]
                yield node.names[depth], node.names[depth - 1] if depth else None, depth, node.words[depth], convs, ends, node.count, node.least, total
                ends = 0
            sums_of[id(node)] = convs, total


_ROWS = pa.schema([("name", pa.binary()), ("above", pa.binary()), *((k, pa.int64()) for k in ("depth", "words", "convs", "ends", "count", "least", "total"))])


def _gathered(paths: DataFrame, count: Column, least: Column, times: Callable[[int, int, int], int]) -> DataFrame:
    """What the tasks' tries hold, in rows of _ROWS; several rows may have one name."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = ZFastTrie()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*trie.expanded(times)), _ROWS)], schema=_ROWS)

        for batch in batches:
            for names, words, n, low in zip(*batch.columns):
                names = names.as_py()
                trie.insert([ROOT, *(names[i : i + NAME] for i in range(0, len(names), NAME))], [0, *words.as_py()], n.as_py(), low.as_py())
                if trie.held > HELD:
                    yield rows()
                    trie = ZFastTrie()
        if trie.held:
            yield rows()

    schema = ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'bigint'}" for f in _ROWS)
    return paths.select("names", "words", count.cast("bigint"), least.cast("bigint")).mapInArrow(gather, schema)


def _paths(conversations: DataFrame, id_col: str, turns_col: str) -> DataFrame:
    """Each conversation as the names of its beginnings, one after another, and the words of each turn."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, bounds = batch.column(1).flatten(), np.concatenate([[0], np.cumsum(batch.column(1).value_lengths().to_numpy())])
            begin, end = np.repeat(bounds[:-1], np.diff(bounds)), np.arange(len(turns)) + 1
            hashes = [turns.field(k).to_numpy().view(np.uint64) for k in ("a", "b")]
            names = np.stack([sums(mixed(h), begin, end) for h in hashes], 1).tobytes()
            blobs = [names[NAME * i : NAME * j] for i, j in zip(bounds[:-1], bounds[1:])]
            words = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), turns.field("words"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(blobs, pa.binary()), words], names=["id", "names", "words"])

    def turn(t: Column) -> Column:
        role, text = (F.coalesce(t[k].cast("string"), F.lit("")) for k in ("role", "text"))
        return F.struct(F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"), F.regexp_count(text, F.lit(r"[^ \t-\r]+")).alias("words"))

    turns = F.coalesce(F.transform(turns_col, turn), F.array().cast("array<struct<a:bigint,b:bigint,words:int>>"))
    ids = F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID))
    named = conversations.select(ids.alias("id"), turns.alias("turns")).mapInArrow(name, "id bigint, names binary, words array<int>")
    return named.groupBy("id").agg(F.min(F.struct("names", "words")).alias("path")).select("id", "path.*")


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of each name, in order and joined by commas: name, sha256.

    The ids of a name may be spread over many tasks, which join them; only the joined texts
    pass through one task, one at a time.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(name: bytes, ids: list[int]) -> pa.RecordBatch:
            text = ",".join("" if i == NO_ID else str(i) for i in ids)
            return pa.RecordBatch.from_arrays([pa.array([name], pa.binary()), pa.array(ids[:1]), pa.array([text])], names=["name", "first", "ids"])

        name, ids, done = None, [], []
        for batch in batches:
            for own, i in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if ids and (own != name or len(ids) == JOINED):
                    done.append(row(name, ids))
                    ids = []
                name = own
                ids.append(i)
            yield from done
            done = []
        if ids:
            yield row(name, ids)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state = None, None
        for batch in batches:
            names, found = [], []
            for own, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if own == name:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    names.append(name)
                    found.append(state.hexdigest())
                name, state = own, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(found, pa.string())], names=["name", "sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([name], pa.binary()), pa.array([state.hexdigest()])], names=["name", "sha256"])

    spread = ends.repartitionByRange("name", "id").sortWithinPartitions("name", "id")
    joined = spread.mapInArrow(join, "name binary, first bigint, ids string")
    return joined.repartition("name").sortWithinPartitions("name", "first").mapInArrow(digest, "name binary, sha256 string")


def conversation_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row for each distinct sequence of turns with which a conversation begins, the empty one included.

    ``turns_col`` is an array of structs with ``role`` and ``text``. Columns: ``id_col``, the
    smallest id among the node's members, which are the conversations that begin with it;
    depth, its number of turns; parent_<id_col>; n_convs, its members; n_children; n_leaves and
    saved_tokens, summed over its subtree: nodes without children, and words that storing each
    node's last turn once would save; ends_sha256, of the ids of members that end here, in order
    and joined by commas.

    A null role or text counts as empty, null turns as none. Rows that repeat an id count as one
    conversation, also if their turns differ. A null id comes before all others and is an empty
    text among the ids hashed. An empty table gives an empty result; other columns are ignored.
    """
    paths = saved(_paths(conversations, id_col, turns_col), "conversation-paths")
    found = _gathered(paths, F.lit(0), F.col("id"), lambda convs, least, depth: convs)
    sums_ = [F.sum(k).alias(k) for k in ("convs", "ends", "total")]
    nodes = saved(found.groupBy("name", "above", "depth", "words").agg(F.min("least").alias("least"), *sums_), "conversation-nodes")

    # A conversation owns the nodes of which it is the smallest member: all from some depth on. So each node is owned once,
    # and what its owner adds to every node above gives sums over distinct nodes.
    leaf = F.max(F.when(F.col("ends") == F.col("convs"), 1).otherwise(0))
    owners = nodes.groupBy(F.col("least").alias("id")).agg(F.min("depth").alias("first"), leaf.alias("leaf"))
    owned = _gathered(paths.join(owners, "id"), F.col("leaf"), F.col("first"), lambda convs, least, depth: int(least <= depth))
    facts = owned.select("name", F.col("count").alias("leaves"), F.col("total").alias("once"), F.lit(0).alias("child"))
    facts = facts.unionByName(nodes.where("depth > 0").select(F.col("above").alias("name"), F.lit(0).alias("leaves"), F.lit(0).alias("once"), F.lit(1).alias("child")))
    facts = facts.groupBy("name").agg(*(F.sum(k).alias(k) for k in ("leaves", "once", "child")))

    last = F.when(F.length("names") > 0, F.expr(f"substring(names, -{NAME}, {NAME})")).otherwise(F.lit(ROOT))
    digests = _digests(paths.select(last.alias("name"), "id"))
    parents = nodes.select(F.col("name").alias("above"), F.col("least").alias("parent"))
    rows = nodes.join(facts, "name").join(digests, "name", "left").join(parents, "above", "left")
    return rows.select(
        F.nullif("least", F.lit(NO_ID)).alias(id_col),
        "depth",
        F.nullif("parent", F.lit(NO_ID)).alias(f"parent_{id_col}"),
        F.col("convs").alias("n_convs"),
        F.col("child").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        (F.col("total") - F.col("once")).alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
