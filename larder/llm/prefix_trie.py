"""What conversations share: a tree of their common beginnings, with the text it saves.

A node stands for a sequence of first turns, and its members are the conversations that start with
it.  Equal conversations are counted first, so each distinct one is looked at once.  Those are sorted
and cut into shards of neighbouring ones, however popular their first turns are.

A shard numbers its turns densely and packs its part of the tree into a double array: the child of
slot ``s`` by turn ``t`` lies in slot ``BASE[s] + t``, and ``CHECK`` names ``s`` there.  Walking the
array gives the nodes.  Only nodes on the way to a shard's first or last conversation can lie in other
shards too; these upper nodes are merged over all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from larder.llm.storage import keep_table
from larder.session import shuffle_partitions

# Turns that a shard holds, more only if a single conversation has more.
SHARD_TURNS = 500_000

# Free slots tried for the children of a node before the array is made longer.
TRIES = 1024

# Rows of shared nodes that are sent to every task; more are joined by their key.
SENT_NODES = 1_000_000

_NODES = ("shared boolean, key binary, parent_key binary, conv_id long, parent_conv_id long, depth long, length long, "
          "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


class DoubleArray:
    """A tree of sequences of whole numbers; sequence ``i`` is ``codes[first[i]:first[i + 1]]``.

    Slot 0 is the root.  Free slots have -1 in ``check``.
    """

    def __init__(self, codes: np.ndarray, first: np.ndarray):
        self.base = np.zeros(1024, dtype=np.int64)
        self.check = np.full(1024, -1, dtype=np.int64)
        self.end = 1
        self._holes = np.zeros(0, dtype=np.int64)
        kinds = int(codes.max(initial=0)) + 1
        for live, at, places in self._levels(first):
            children = np.unique(at * kinds + codes[places])
            parents, codes_of = children // kinds, children % kinds
            starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
            sizes = np.diff(np.append(starts, len(parents)))
            for start, size in sorted(zip(starts[sizes > 1], sizes[sizes > 1]), key=lambda x: -x[1]):
                self._place(parents[start], codes_of[start : start + size])
            single = starts[sizes == 1]
            slots = self._free(len(single))
            self.base[parents[single]] = slots - codes_of[single]
            self.check[slots] = parents[single]
            at[:] = self.base[at] + codes[places]
        self.base, self.check = self.base[: self.end], self.check[: self.end]

    @staticmethod
    def _levels(first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Level by level: the sequences that go on, the slots they have reached and the places of their next codes."""
        live, depth = np.flatnonzero(np.diff(first)), 0
        at = np.zeros(len(live), dtype=np.int64)
        while len(live):
            yield live, at, first[live] + depth
            depth += 1
            on = first[live] + depth < first[live + 1]
            live, at = live[on], at[on]

    def _reach(self, end: int) -> None:
        """Make room up to ``end``."""
        if end > len(self.check):
            more = max(end, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, dtype=np.int64))
            self.check = np.append(self.check, np.full(more, -1, dtype=np.int64))
        self.end = max(self.end, end)

    def _free(self, count: int) -> np.ndarray:
        """Free slots, those between others first."""
        slots, self._holes = self._holes[:count], self._holes[count:]
        start = self.end
        self._reach(start + count - len(slots))
        return np.append(slots, np.arange(start, self.end))

    def _place(self, parent: int, codes: np.ndarray) -> None:
        """Give a node the first base at which the slots of all its children are free."""
        bases = self._holes[:TRIES] - codes[0]
        slots = bases[:, None] + codes
        inside = slots < self.end
        fits = np.flatnonzero((~inside | (self.check[np.where(inside, slots, 0)] == -1) & (slots > 0)).all(axis=1))
        base = bases[fits[0]] if len(fits) else self.end - codes[0]
        slots, start = base + codes, self.end
        self._reach(int(slots[-1]) + 1)
        self.base[parent], self.check[slots] = base, parent
        holes = np.append(self._holes, np.arange(start, self.end))
        self._holes = holes[self.check[holes] == -1]

    def walk(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The slot that each code of the sequences leads to, -1 behind one that the tree lacks."""
        slots = np.full(len(codes), -1, dtype=np.int64)
        for _, at, places in self._levels(first):
            to = self.base[at] + codes[places]
            inside = (at >= 0) & (to > 0) & (to < self.end)
            at[:] = np.where(inside & (self.check[np.where(inside, to, 0)] == at), to, -1)
            slots[places] = at
        return slots


def _dense(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Numbers from 0 for the turns; children of a node that are new get neighbouring ones."""
    order = np.lexsort(keys)
    new = np.append(True, (keys[:, order[1:]] != keys[:, order[:-1]]).any(axis=0))[: len(order)]
    kinds = np.empty(len(order), dtype=np.int64)
    kinds[order] = np.cumsum(new) - 1
    depth = np.arange(len(order)) - np.repeat(first[:-1], np.diff(first))
    by_depth = np.argsort(depth, kind="stable")
    seen = np.unique(kinds[by_depth], return_index=True)[1]
    numbers = np.empty(len(seen), dtype=np.int64)
    numbers[np.argsort(seen)] = np.arange(len(seen))
    return numbers[kinds]


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of a shard; those that other shards may have too hold this shard's part of the sums."""
    rows = pa.Table.from_batches(list(batches)).combine_chunks() if (batches := [b for b in batches if len(b)]) else None
    if rows is None:
        return
    turns = rows.column("turns").combine_chunks()
    first = np.append(0, np.cumsum(turns.value_lengths().to_numpy(zero_copy_only=False)))
    turns = turns.flatten()
    keys = np.stack([turns.field(name).to_numpy() for name in ("a", "b")])
    codes = _dense(keys, first)
    tree = DoubleArray(codes, first)
    slots, sizes = tree.walk(codes, first), np.diff(first)

    count, parent = tree.end, tree.check.copy()
    depth, length = np.zeros((2, count), dtype=np.int64)
    depth[slots] = np.arange(len(slots)) - np.repeat(first[:-1], sizes) + 1
    length[slots] = turns.field("length").to_numpy()
    convs, members = rows.column("conv_id").to_numpy(), rows.column("members").to_numpy()
    smallest, n_convs = np.full(count, np.iinfo(np.int64).max), np.zeros(count, dtype=np.int64)
    np.minimum.at(smallest, slots, np.repeat(convs, sizes))
    np.add.at(n_convs, slots, np.repeat(members, sizes))
    smallest[0], n_convs[0] = convs.min(), members.sum()
    last = np.zeros(len(convs), dtype=np.int64)
    last[sizes > 0] = slots[first[1:][sizes > 0] - 1]
    ends = np.full(count, None, dtype=object)
    ends[last] = rows.column("ends").to_numpy()

    # The ways to the first and the last conversation, with a digest of each one's turns so far.
    shared, digests = np.zeros(count, dtype=bool), np.full(count, None, dtype=object)
    shared[0], digests[0] = True, hashlib.sha256().digest()
    for i in {0, len(convs) - 1}:
        way = hashlib.sha256()
        for place in range(first[i], first[i + 1]):
            way.update(keys[:, place].tobytes())
            shared[slots[place]], digests[slots[place]] = True, way.digest()

    children, leaves, saved = np.zeros((3, count), dtype=np.int64)
    nodes = np.append(0, np.flatnonzero(parent >= 0))
    nodes = nodes[np.argsort(-depth[nodes], kind="stable")]
    for level in np.split(nodes, np.flatnonzero(np.diff(depth[nodes])) + 1):
        own = level[~shared[level]]
        leaves[own] += children[own] == 0
        saved[own] += (n_convs[own] - 1) * length[own]
        for total, part in ((children, 1), (leaves, leaves[own]), (saved, saved[own])):
            np.add.at(total, parent[own], part)

    above = parent[nodes]
    inner = (above >= 0) & ~shared[above]
    columns = [shared[nodes], digests[nodes], np.where((above >= 0) & ~inner, digests[above], None), smallest[nodes],
               pa.array(smallest[above], mask=~inner), depth[nodes], length[nodes], n_convs[nodes], children[nodes], leaves[nodes], saved[nodes], ends[nodes]]
    kinds = [pa.bool_(), pa.binary(), pa.binary(), *[pa.int64()] * 8, pa.string()]
    yield from pa.Table.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, k) for c, k in zip(columns, kinds)],
                                    [part.split()[0] for part in _NODES.split(", ")]).to_batches(10_000)


def _merge_shared(nodes: pd.DataFrame) -> pd.DataFrame:
    """Complete the sums of shared nodes from the bottom up."""
    nodes = nodes.sort_values("depth", ascending=False, ignore_index=True)
    place = {key: i for i, key in enumerate(nodes["key"])}
    above = [place.get(key, -1) for key in nodes["parent_key"]]
    children, leaves, saved = (nodes[c].tolist() for c in ("n_children", "n_leaves", "saved_tokens"))
    own = ((nodes["n_convs"] - 1) * nodes["length"]).tolist()
    for i, parent in enumerate(above):
        leaves[i] += children[i] == 0
        saved[i] += own[i]
        if parent >= 0:
            children[parent] += 1
            leaves[parent] += leaves[i]
            saved[parent] += saved[i]
    convs = nodes["conv_id"].tolist()
    parents = pd.array([convs[p] if p >= 0 else None for p in above], dtype="Int64")
    return nodes.assign(n_children=children, n_leaves=leaves, saved_tokens=saved, parent_conv_id=parents)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smallest id, number and digest of the ids of equal conversations, which come in order."""
    key, smallest, members, digest = None, 0, 0, None
    for batch in batches:
        keys = np.stack([batch.column(name).to_numpy() for name in ("a", "b")])
        starts = np.append(0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1)[: len(batch)]
        ids, done = batch.column("conv_id").to_pylist(), []
        for start, stop in zip(starts, np.append(starts[1:], len(ids))):
            text = ",".join(map(str, ids[start:stop])).encode()
            if key == (own := tuple(keys[:, start])):
                digest.update(b"," + text)
                members += int(stop - start)
                continue
            if key:
                done.append((smallest, members, digest.hexdigest()))
            key, smallest, members, digest = own, ids[start], int(stop - start), hashlib.sha256(text)
        yield _group_rows(done)
    if key:
        yield _group_rows([(smallest, members, digest.hexdigest())])


def _group_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))], ["conv_id", "members", "ends"])


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one (the root) on.

    Turns are equal if role and text are; a null role or text counts as empty.  They stand in the order of
    ``turn_col``, null first, equal ones in a fixed order of their contents.  ``conversations`` may name
    further ones that have no turns.  Rows without a conversation (whole numbers) take no part.  A task
    holds 32 bytes for each turn of a conversation, not its text.

    Returns, for each node: ``conv_id``, its smallest member; ``depth``; ``parent_conv_id``; ``n_convs``,
    its members; ``n_children``; ``n_leaves`` below it, itself included; ``saved_tokens``, the code points
    that storing each shared turn once saves in its subtree; and ``ends_sha256``, a digest of the ids of
    the members that end there, in order and joined by commas.  Without conversations there is no node.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    # Two hashes of 64 bits tell turns apart.
    turn = F.struct(F.col(turn_col).alias("turn"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
                    F.length(text).cast("long").alias("length"))
    rows = turns.select(F.col(conv_col).cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col(conv_col).cast("long"), F.lit(None).cast(rows.schema["turn"].dataType)))
    in_order = F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["a"], t["b"], t["length"]))
    whole = keep_table(rows.where("conv_id is not null").groupBy("conv_id").agg(in_order.alias("turns")), "conversations")

    keys = whole.select(F.xxhash64("turns").alias("a"), F.xxhash64(F.lit(1), "turns").alias("b"), "conv_id")
    groups = keys.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(_groups, "conv_id long, members long, ends string")
    distinct = groups.join(whole, "conv_id")
    shards = max(shuffle_partitions(spark), (whole.agg(F.sum(F.size("turns"))).first()[0] or 0) // SHARD_TURNS)
    nodes = keep_table(distinct.repartitionByRange(shards, "turns").sortWithinPartitions("turns").mapInArrow(_shard_nodes, _NODES), "tree-nodes")

    # At most two ways through the tree for each shard.
    parts = nodes.where("shared").groupBy("key", "parent_key", "depth", "length").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ends_sha256").alias("ends_sha256"))
    upper = keep_table(parts.groupBy(F.lit("upper")).applyInPandas(_merge_shared, parts.withColumn("parent_conv_id", F.lit(None).cast("long")).schema), "upper-nodes")
    names = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("upper_conv_id"))
    lower = nodes.where("not shared").join(F.broadcast(names) if names.count() <= SENT_NODES else names, "parent_key", "left")
    lower = lower.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "upper_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    ends = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    return upper.select(*columns, ends).union(lower.select(*columns, ends))
