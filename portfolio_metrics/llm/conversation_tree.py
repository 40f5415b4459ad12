"""The tree of shared beginnings of conversations, and the tokens that sharing them saves.

A node stands for a sequence of first turns; the conversations that begin with
it are its members.  Conversations are sorted by their turns and cut into
blocks of neighbours.  A block's tree is a string of balanced parentheses: "("
on the way down to a node and ")" on the way back.  The parenthesis that closes
a node ends its subtree, pairs "()" are leaves, and running totals between the
two parentheses give every sum over the subtree.

Only the first and the last conversation of a block can share nodes with other
blocks.  The blocks send these two paths on, with what they have counted along
them, and one pass over the sorted paths of all blocks puts them together.  So
the load of a very common beginning is spread over as many blocks as it fills.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portfolio_metrics.operators.joins import join_per_key, materialize

WORDS = r"[^\x20\x09-\x0D]+"
DIGEST = 16  # bytes that stand for a turn, and for a node that blocks share
BLOCK_TURNS = 400_000  # of one tree
LISTED_IDS = 10_000  # in one row on their way to a digest
NOBODY = np.iinfo(np.int64).max

NUMBERS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
#: What a block has counted at each depth of a path.
COUNTS = ("n_convs", "smallest", "n_children", "n_leaves", "saved_tokens", "words")
NODE = ", ".join(f"{name} bigint" for name in NUMBERS) + ", ends_sha256 string, parent_key binary"
PATH = "turns binary, " + ", ".join(f"{name} array<bigint>" for name in COUNTS)
ENDS = "key binary, first bigint, ids string"


class Parentheses:
    """Balanced parentheses, with the least excess of opening ones in blocks of 1, 2, 4, 8 and more positions."""

    def __init__(self, opening: np.ndarray):
        self.opening = opening
        self.least = [np.cumsum(np.where(opening, 1, -1))]
        while len(self.least[-1]) > 1:
            if len(self.least[-1]) % 2:
                self.least[-1] = np.append(self.least[-1], NOBODY)
            self.least.append(self.least[-1].reshape(-1, 2).min(axis=1))

    def find_close(self, opened: np.ndarray) -> np.ndarray:
        """Positions of the parentheses that close those at ``opened``: the first later ones with less excess."""
        bound, top = self.least[0][opened], len(self.least) - 1
        block, height = opened + 1, np.full(len(opened), top)
        searching = np.arange(len(opened))
        for level, least in enumerate(self.least):  # up, past blocks without such a position
            at = block[searching]
            hit = (at % 2 == 1) & (least[at] < bound[searching])
            height[searching[hit]] = level
            searching = searching[~hit]
            block[searching] = (block[searching] + 1) // 2
        for level in range(top, 0, -1):  # down, into the first half that has one
            inside = np.flatnonzero(height >= level)
            left = block[inside] * 2
            block[inside] = left + (self.least[level - 1][left] >= bound[inside])
        return block


class BlockTree:
    """The tree of some conversations, sorted by their turns' digests; nodes are numbered on the way down, the root is 0."""

    def __init__(self, ids: list[int], paths: list[bytes], words: list[np.ndarray]):
        self.ids = np.array(ids, dtype=np.int64)
        lengths = np.array([len(p) // DIGEST for p in paths])
        shared = np.array([0, *map(shared_turns, paths, paths[1:])])
        opened, closed = lengths - shared, np.append(0, lengths[:-1]) - shared
        runs = np.stack([closed, opened], axis=1).ravel()
        self.tree = Parentheses(np.concatenate([[True], np.repeat(np.arange(len(runs)) % 2 == 1, runs), np.zeros(lengths[-1] + 1, dtype=bool)]))
        opening = self.tree.opening

        places = np.flatnonzero(opening)
        closes = self.tree.find_close(places)
        self.n = len(places)
        self.depth = self.tree.least[0][places] - 1
        self.after = np.arange(self.n) + (closes - places + 1) // 2  # the first node past the subtree
        self.words = np.concatenate([[0], *[w[s:] for w, s in zip(words, shared)]]).astype(np.int64)
        self.parent = self._parents()

        # Conversations end at nodes in their own order, so members of a node are neighbours.
        self.end = np.cumsum(opened)
        ended = np.searchsorted(self.end, np.arange(self.n + 1))
        self.first_end, self.past_ends = ended[:-1], ended[1:]
        self.n_convs = ended[self.after] - ended[:-1]
        leaf = np.append(0, np.cumsum(opening[:-1] & ~opening[1:]))
        self.n_leaves = leaf[closes] - leaf[places]
        saved = np.append(0, np.cumsum((self.n_convs - 1) * self.words))
        self.saved_tokens = saved[self.after] - saved[:-1]
        self.n_children = np.bincount(self.parent[1:], minlength=self.n)
        self.smallest = self._smallest()

    def _parents(self) -> np.ndarray:
        """The last node before each one that is a level higher."""
        number = np.arange(self.n)
        by_level = np.argsort(self.depth, kind="stable")
        place = np.searchsorted((self.depth * self.n + number)[by_level], (self.depth - 1) * self.n + number) - 1
        return np.where(self.depth > 0, by_level[place], -1)

    def _smallest(self) -> np.ndarray:
        """The smallest conversation of each subtree, carried up level by level."""
        smallest = np.full(self.n, NOBODY)
        np.minimum.at(smallest, self.end, self.ids)
        by_level = np.argsort(self.depth, kind="stable")
        starts = np.searchsorted(self.depth[by_level], np.arange(1, self.depth.max() + 2))
        for start, end in zip(starts[-2::-1], starts[:0:-1]):
            nodes = by_level[start:end]
            np.minimum.at(smallest, self.parent[nodes], smallest[nodes])
        return smallest

    def ids_ending_at(self, node: int) -> list[int]:
        return self.ids[self.first_end[node] : self.past_ends[node]].tolist()


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of first turns that two paths have in common."""
    size = min(len(a), len(b))
    if a[:DIGEST] != b[:DIGEST] or not size:
        return 0
    if a[:size] == b[:size]:
        return size // DIGEST
    x, y = np.frombuffer(a[:size], "<u8"), np.frombuffer(b[:size], "<u8")
    return int((x != y).argmax()) * 8 // DIGEST


def path_keys(path: bytes) -> list[bytes]:
    """A key for each node of a path, from the root on."""
    running, keys = hashlib.blake2b(digest_size=DIGEST), []
    for start in range(0, len(path) + 1, DIGEST):
        keys.append(running.digest())
        running.update(path[start : start + DIGEST])
    return keys


def ids_digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def block_rows(tree: BlockTree, first: bytes, last: bytes) -> tuple[dict, list[dict], list[dict]]:
    """A block's finished nodes, its two outer paths, and the conversations that end on them.

    Nodes on the path of the first or the last conversation may go on in other
    blocks.  They carry what hangs below them off these paths; a node on both
    paths counts on the first one.
    """
    number, on_first = np.arange(tree.n), np.arange(tree.n) <= len(first) // DIGEST
    outer = on_first | (tree.after == tree.n)
    keys = {True: path_keys(first), False: path_keys(last)}
    key = {k: keys[bool(on_first[k])][tree.depth[k]] for k in np.flatnonzero(outer).tolist()}

    inner = number[~outer]
    parent = tree.parent[inner]
    below = outer[parent]  # inner nodes right below an outer one
    hanging = {"n_children": np.ones(len(inner), dtype=np.int64), "n_leaves": tree.n_leaves[inner], "saved_tokens": tree.saved_tokens[inner]}
    counts = {"n_convs": tree.n_convs, "smallest": tree.smallest, "words": tree.words}
    for name, values in hanging.items():
        counts[name] = np.zeros(tree.n, dtype=np.int64)
        np.add.at(counts[name], parent[below], values[below])

    paths = []
    for path, nodes in ((first, number[on_first]), (last, number[tree.after == tree.n])):
        row = {name: counts[name][nodes] for name in COUNTS}
        if paths:
            again = on_first[nodes]
            row |= {name: np.where(again, NOBODY if name == "smallest" else 0, row[name]) for name in COUNTS if name != "words"}
        paths.append({"turns": path, **{name: row[name].tolist() for name in COUNTS}})

    finished = {
        "conv_id": tree.smallest[inner], "depth": tree.depth[inner], "parent_conv_id": pa.array(tree.smallest[parent], mask=below),
        "n_convs": tree.n_convs[inner], "n_children": tree.n_children[inner], "n_leaves": tree.n_leaves[inner],
        "saved_tokens": tree.saved_tokens[inner], "ends_sha256": [ids_digest(tree.ids_ending_at(k)) for k in inner.tolist()],
        "parent_key": [key[p] if b else None for p, b in zip(parent.tolist(), below.tolist())]}
    ends = []
    for k in key:
        ids = tree.ids_ending_at(k)
        ends += [{"key": key[k], "first": ids[i], "ids": ",".join(map(str, ids[i : i + LISTED_IDS]))} for i in range(0, len(ids), LISTED_IDS)]
    return finished, paths, ends


def sorted_blocks(batches: Iterator[pa.RecordBatch], block_turns: int) -> Iterator[tuple[list[int], list[bytes], list[np.ndarray]]]:
    """Neighbouring conversations in blocks of a bounded size; each counts as one turn more than it has."""
    ids, paths, words, turns = [], [], [], 0
    for batch in batches:
        for conv_id, path, counts in zip(*(batch.column(i) for i in range(3))):
            ids.append(conv_id.as_py())
            paths.append(path.as_py())
            words.append(counts.values.to_numpy())
            turns += len(words[-1]) + 1
            if turns >= block_turns:
                yield ids, paths, words
                ids, paths, words, turns = [], [], [], 0
    if ids:
        yield ids, paths, words


def joined_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes that blocks share, put together from all blocks' outer paths in order.

    Only the path of the moment is held: a node is finished, and added to its
    parent, once a path comes that leaves it.
    """
    children, leaves, saved = (COUNTS.index(name) for name in ("n_children", "n_leaves", "saved_tokens"))
    names = ["key", "parent_key", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    open_path, open_keys, held = b"", [], np.zeros((0, len(COUNTS)), dtype=np.int64)

    def leave(depth: int) -> Iterator[pa.RecordBatch]:
        rows = []
        for d in range(len(held) - 1, depth, -1):
            n, smallest, _, _, _, words = held[d].tolist()
            held[d, leaves] += held[d, children] == 0
            held[d, saved] += (n - 1) * words
            rows.append((open_keys[d], open_keys[d - 1] if d else None, smallest, d, n, *held[d, [children, leaves, saved]].tolist()))
            if d:
                held[d - 1, [children, leaves, saved]] += [1, held[d, leaves], held[d, saved]]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) if i > 1 else pa.array(c, pa.binary()) for i, c in enumerate(zip(*rows))], names)

    for batch in batches:
        for row in batch.to_pylist():
            if len(held):
                kept = shared_turns(open_path, row["turns"])
                yield from leave(kept)
                held = held[: kept + 1]
            counts = np.array([row[name] for name in COUNTS], dtype=np.int64).T
            new = counts[len(held) :]
            held[:, [0, 2, 3, 4]] += counts[: len(held), [0, 2, 3, 4]]
            held[:, 1] = np.minimum(held[:, 1], counts[: len(held), 1])
            held = np.concatenate([held, new])
            open_path, open_keys = row["turns"], path_keys(row["turns"])
    yield from leave(-1)


def listed_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each key from its lists of ids, which come in order."""
    key, running = None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([running.hexdigest()])], ["key", "ends_sha256"])

    for batch in batches:
        for row in batch.to_pylist():
            if row["key"] != key:
                if running:
                    yield finished()
                key, running = row["key"], hashlib.sha256(row["ids"].encode())
            else:
                running.update(b"," + row["ids"].encode())
    if running:
        yield finished()


def sorted_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id``, the digests of its turns in a row, and the words of each turn; texts themselves stay where they are."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", role.alias("role"), digest.alias("digest"), F.regexp_count(text, F.lit(WORDS)).alias("words"))
    rows = turns.select("conv_id", turn.alias("t")).unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    # NULL stands for a conversation without turns, and lists leave it out.
    in_order = rows.filter(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return in_order.select("conv_id", F.unhex(F.array_join(F.transform("t", lambda t: t["digest"]), "")).alias("turns"),
                           F.transform("t", lambda t: t["words"]).alias("words"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per different sequence of first turns in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is known by its smallest conversation and its depth; the root has no
    turn.  ``saved_tokens`` are the words that need not be read again if every
    node of the subtree is read once for all its members.  ``ends_sha256`` is the
    digest of the conversations that end at the node.

    Turns are in the order of ``turn``, NULL first; equal ones go by role, then
    by digest, and rows sent twice are two turns.  A NULL role or text is an
    empty one.  Rows without ``conv_id`` belong to no conversation.
    ``conversations`` may name more of them, which have no turns.  A
    conversation passes through one task as 20 bytes a turn.
    """
    conversations = turns if conversations is None else conversations
    paths = materialize(sorted_conversations(turns, conversations), "conversation_paths")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, own, words in sorted_blocks(batches, block_turns):
            parts = block_rows(BlockTree(ids, own, words), own[0], own[-1])
            yield from _side_by_side(*parts)

    schema = f"node struct<{_fields(NODE)}>, path struct<{_fields(PATH)}>, ends struct<{_fields(ENDS)}>"
    in_order = paths.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    found = materialize(in_order.select("conv_id", "turns", "words").mapInArrow(blocks, schema), "conversation_blocks")

    outer = found.filter("path is not null").select("path.*").repartition(1).sortWithinPartitions("turns")
    numbers = ", ".join(f"{name} bigint" for name in NUMBERS if name != "parent_conv_id")
    shared = materialize(outer.mapInArrow(joined_paths, f"key binary, parent_key binary, {numbers}"), "shared_nodes")
    lists = found.filter("ends is not null").select("ends.*").repartition("key").sortWithinPartitions("key", "first")
    digests = lists.mapInArrow(listed_digests, "key binary, ends_sha256 string")
    whole = shared.join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(ids_digest([])))).drop("key")

    nodes = found.filter("node is not null").select("node.*").unionByName(whole, allowMissingColumns=True)
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("of_shared"))
    return join_per_key(nodes, parents, ["parent_key"], "shared_parents").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "of_shared").alias("parent_conv_id"), *NUMBERS[3:], "ends_sha256")


def _fields(ddl: str) -> str:
    return ", ".join(field.replace(" ", ": ", 1) for field in ddl.split(", "))


def _side_by_side(finished: dict, paths: list[dict], ends: list[dict]) -> Iterator[pa.RecordBatch]:
    """Rows of three kinds in one table: each has one column filled."""
    long, longs = pa.int64(), pa.list_(pa.int64())
    kinds = [pa.struct([*((name, long) for name in NUMBERS), ("ends_sha256", pa.string()), ("parent_key", pa.binary())]),
             pa.struct([("turns", pa.binary()), *((name, longs) for name in COUNTS)]),
             pa.struct([("key", pa.binary()), ("first", long), ("ids", pa.string())])]
    nodes = pa.StructArray.from_arrays([pa.array(finished[f.name], f.type) if not isinstance(finished[f.name], pa.Array) else finished[f.name]
                                        for f in kinds[0]], fields=list(kinds[0]))
    for i, rows in enumerate((nodes, pa.array(paths, kinds[1]), pa.array(ends, kinds[2]))):
        if len(rows):
            columns = [rows if i == k else pa.nulls(len(rows), kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["node", "path", "ends"])
