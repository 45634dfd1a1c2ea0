"""A trie over whole conversations: which ones share their first turns, and what sharing them would save.

Every distinct turn gets a number in a dictionary, so a conversation is a short list
of numbers. The lists are sorted and cut into shards. Each shard builds a ternary search tree
of its own and settles every node that no other shard can hold. What remains are the nodes
on the way to a shard's first and last conversation; one pass over these few, in order,
joins the pieces.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import attach_group, saved, slices, small_or_shuffled

TURNS_PER_SHARD = 200_000

ROOT = 0
NONE = -1

_PIECES = ("above bigint, spine boolean, place bigint, depth bigint, code bigint, n_bytes bigint, conv_id bigint, "
           "parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, "
           "ends string, ends_sha256 string")
_MERGED = ("depth bigint, code bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
           "n_leaves bigint, saved_tokens bigint, ends_sha256 string, places array<bigint>")


class TernaryTree:
    """Sequences of numbers; ``low`` and ``high`` lead to siblings, ``equal`` to the first child found."""

    def __init__(self):
        self.code, self.low, self.equal, self.high = [None], [NONE], [NONE], [NONE]

    def _new(self, code: int) -> int:
        self.code.append(code)
        for links in (self.low, self.equal, self.high):
            links.append(NONE)
        return len(self.code) - 1

    def insert(self, codes: list[int]) -> list[int]:
        """The nodes along a sequence, from the root to its end."""
        path, at = [ROOT], ROOT
        for code in codes:
            links, node = self.equal, at
            while (following := links[node]) != NONE and self.code[following] != code:
                node = following
                links = self.low if code < self.code[node] else self.high
            if following == NONE:
                following = links[node] = self._new(code)
            at = following
            path.append(at)
        return path

    def in_order(self):
        """Nodes before their children and siblings by code: ``node``, place of its parent in this order, depth."""
        stack, place = [(ROOT, NONE, 0, False)], 0
        while stack:
            node, parent, depth, siblings_done = stack.pop()
            if siblings_done:
                yield node, parent, depth
                if self.equal[node] != NONE:
                    stack.append((self.equal[node], place, depth + 1, False))
                place += 1
                continue
            if self.high[node] != NONE:
                stack.append((self.high[node], parent, depth, False))
            stack.append((node, parent, depth, True))
            if self.low[node] != NONE:
                stack.append((self.low[node], parent, depth, False))


def median_first(n: int):
    """The numbers below ``n``, the middle of each range before its halves, so that sorted keys give a balanced tree."""
    ranges = [(0, n)]
    while ranges:
        first, last = ranges.pop()
        if first < last:
            middle = (first + last) // 2
            yield middle
            ranges += [(first, middle), (middle + 1, last)]


class Subtree:
    """What is known of a node: its members and the totals of the settled nodes below it."""

    __slots__ = ("n", "least", "children", "leaves", "saved", "digest")

    def __init__(self):
        self.n = self.children = self.leaves = self.saved = 0
        self.least = self.digest = None

    def add(self, n: int, least: int | None, children: int, leaves: int, saved_: int) -> None:
        self.n += n
        self.children += children
        self.leaves += leaves
        self.saved += saved_
        if least is not None and (self.least is None or least < self.least):
            self.least = least

    def settle(self, n_bytes: int) -> None:
        """Count the node itself, once all below it is known."""
        self.saved += (self.n - 1) * n_bytes
        self.leaves = self.leaves or 1

    def add_ends(self, ids: str) -> None:
        if ids:
            if self.digest:
                self.digest.update(b",")
            self.digest = self.digest or hashlib.sha256()
            self.digest.update(ids.encode())


def turn_dictionary(turns: DataFrame) -> DataFrame:
    """Every distinct turn: ``code`` (ascending by role, then text), ``role``, ``text``, ``key``, ``n_bytes``, ``uses``."""
    distinct = turns.groupBy("role", "text").agg(F.count("*").alias("uses")).orderBy("role", "text")
    return saved(distinct.select(F.monotonically_increasing_id().alias("code"), "role", "text", _turn_key().alias("key"),
                                 F.octet_length("text").cast("bigint").alias("n_bytes"), "uses"), "turn-dictionary")


def _turn_key():
    return F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text").cast("binary"), 256))


def _shard_nodes(batches):
    """One shard's nodes; those on its two outer paths (``spine``) are left open."""
    sequences = []
    for batch in slices(batches, 1024):
        for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist()):
            codes = [t["code"] for t in turns]
            if not sequences or sequences[-1][0] != codes:
                sequences.append((codes, [t["n_bytes"] for t in turns], []))
            sequences[-1][2].append(conv_id)
    if not sequences:
        return
    tree, sizes, ends, spine = TernaryTree(), {ROOT: 0}, {}, set()
    for i in median_first(len(sequences)):
        codes, n_bytes, ids = sequences[i]
        path = tree.insert(codes)
        sizes.update(zip(path[1:], n_bytes))
        ends[path[-1]] = ids
        if i in (0, len(sequences) - 1):
            spine.update(path)
    order = list(tree.in_order())
    known = [Subtree() for _ in order]
    first_place = TaskContext.get().partitionId() << 40
    for place in range(len(order) - 1, -1, -1):
        node, parent, _ = order[place]
        here, ids = known[place], ends.get(node, ())
        here.add(len(ids), ids[0] if ids else None, 0, 0, 0)
        if node not in spine:
            here.settle(sizes[node])
            known[parent].add(here.n, here.least, 1, here.leaves, here.saved)
    schema = pa.schema([(f, {"boolean": pa.bool_(), "string": pa.string()}.get(t, pa.int64()))
                        for f, t in (c.split() for c in _PIECES.split(", "))])
    for start in range(0, len(order), 10_000):
        rows = []
        for place in range(start, min(start + 10_000, len(order))):
            node, parent, depth = order[place]
            here, is_spine, ids = known[place], node in spine, ",".join(map(str, ends.get(node, ())))
            under_spine = not is_spine and order[parent][0] in spine
            rows.append((first_place + parent if under_spine else None, is_spine, first_place + place, depth, tree.code[node],
                         sizes[node], here.least, None if is_spine or under_spine else known[parent].least, here.n, here.children,
                         here.leaves, here.saved, ids if is_spine else None,
                         None if is_spine else hashlib.sha256(ids.encode()).hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _join_spines(batches):
    """Open nodes of all shards in order, equal ones joined. Only the path to the current node is held."""
    schema = pa.schema([(f, {"string": pa.string(), "array<bigint>": pa.list_(pa.int64())}.get(t, pa.int64()))
                        for f, t in (c.split() for c in _MERGED.split(", "))])
    path, done = [], []

    def close():
        code, n_bytes, here, places, waiting = path.pop()
        here.settle(n_bytes)
        digest = here.digest or hashlib.sha256()
        row = [len(path), code, here.least, None, here.n, here.children, here.leaves, here.saved, digest.hexdigest(), places]
        # A parent's smallest member is known only when the parent closes.
        for child in waiting:
            child[3] = here.least
        done.extend(waiting)
        if path:
            path[-1][2].add(here.n, here.least, 1, here.leaves, here.saved)
            path[-1][4].append(row)
        else:
            done.append(row)

    def block():
        rows, done[:] = list(done), []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for batch in slices(batches):
        for r in batch.to_pylist():
            depth = r["depth"]
            if len(path) <= depth or path[depth][0] != r["code"]:
                while len(path) > depth:
                    close()
                path.append((r["code"], r["n_bytes"], Subtree(), [], []))
            _, _, here, places, _ = path[depth]
            here.add_ends(r["ends"])
            here.add(r["n_convs"], r["conv_id"], r["n_children"], r["n_leaves"], r["saved_tokens"])
            places.append(r["place"])
        if len(done) > 10_000:
            yield block()
    while path:
        close()
    if done:
        yield block()


def conversation_trie(conversations: DataFrame, all_ids: DataFrame | None = None,
                      turns_per_shard: int = TURNS_PER_SHARD) -> tuple[DataFrame, DataFrame]:
    """Every distinct beginning of a conversation, and the dictionary of turns.

    Reads ``conv_id`` (whole numbers), ``turn``, ``role`` and ``text``; other columns are ignored. Turns come
    in the order of ``turn``, null first, then by role and text; a repeated row is a turn of its own.
    A null role or text is empty, and rows without ``conv_id`` are left out. ``all_ids`` may name
    conversations that have no turns: these belong to the root only. No conversations, no nodes.

    One row per node: ``conv_id`` (its smallest member), ``depth``, ``code`` (its last turn in the dictionary),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (bytes of text that
    storing shared turns once saves in its subtree) and ``ends_sha256`` (SHA-256 of the ids that end here).
    Texts of any length are moved only to build the dictionary. A conversation has to fit one row as
    16 bytes a turn. However many conversations are alike, they are spread over shards.
    """
    turns = conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    dictionary = turn_dictionary(turns)
    keyed = saved(turns.select("conv_id", "turn", _turn_key().alias("key")), "turn-keys")
    coded = attach_group(keyed, dictionary.select("key", "code", "n_bytes", "uses"), "key", "uses")
    sequences = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "code", "n_bytes"))).alias("turns"))
    if all_ids is not None:
        ids = all_ids.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
        sequences = sequences.join(ids, "conv_id", "full")
    sequences = saved(sequences.select(
        "conv_id", F.coalesce(F.transform("turns", lambda t: F.struct(t["code"].alias("code"), t["n_bytes"].alias("n_bytes"))),
                              F.array().cast("array<struct<code:bigint,n_bytes:bigint>>")).alias("turns")), "turn-sequences")
    shards = keyed.count() // turns_per_shard + 1
    pieces = saved(sequences.repartitionByRange(shards, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
                   .mapInArrow(_shard_nodes, _PIECES), "trie-pieces")
    joined = saved(pieces.filter("spine").repartition(1).sortWithinPartitions("place").mapInArrow(_join_spines, _MERGED), "trie-spines")
    above = small_or_shuffled(saved(joined.select(F.explode("places").alias("above"), F.col("conv_id").alias("above_conv_id")),
                                    "trie-spine-places"))
    columns = ["conv_id", "depth", "code", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = pieces.filter("NOT spine").join(above, "above", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above_conv_id"))
    return joined.select(columns).unionByName(inner.select(columns)), dictionary
