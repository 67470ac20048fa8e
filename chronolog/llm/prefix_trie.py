"""The trie of conversation prefixes, from sorted neighbours.

1. All conversations are sorted by their turns over the whole cluster. Neighbours then
   share the longest prefixes, and the length of that prefix (LCP) is an edge between them.
2. Each partition joins its conversations by union-find over these edges, the deepest
   first. A merge makes a branching node, or adds a child to one of the same depth; the
   nodes between two branchings have one child each.
3. Only nodes on the paths of a partition's first and last conversation can go on in
   another partition. Everything else is finished; what hangs from an open node is
   contracted into a few sums. The open paths of all partitions, two for each, are merged,
   and children of open nodes look up their parents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolog.llm.tables import Steps, small

TURNS = 1_000_000  # in a partition; some 50 MB in its task
NO_MEMBERS = hashlib.sha256(b"").hexdigest()
NODE = "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
# Nodes that may go on elsewhere: key and parent_key tell them apart, chars is the length of
# the last turn's text, ends the ids of members that end here.
FOREST = f"{NODE}, key binary, parent_key binary, open boolean, chars long, part int, ends string"


def turn_paths(turns: DataFrame) -> DataFrame:
    """``(conv_id, path, chars)`` for ``turns (conv_id, turn, role, text)``: two hashes for
    each turn, and the length of its text. Texts aren't shuffled."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.length(text).alias("chars"))
    rows = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return rows.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"]))).alias("path"),
        F.transform("turns", lambda t: t["chars"]).alias("chars"),
    )


def shared_turns(turns: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many leading turns each path shares with the next one."""
    length = np.diff(first)
    most = np.minimum(length[:-1], length[1:])
    shared, left = np.zeros(len(most), np.int64), np.flatnonzero(most > 0)
    depth = 0
    while len(left):
        same = (turns[first[left] + depth] == turns[first[left + 1] + depth]).all(1)
        left = left[same]
        depth += 1
        shared[left] = depth
        left = left[most[left] > depth]
    return shared


class _Forest:
    """Branching nodes over neighbouring paths; node i is at first the end of path i."""

    def __init__(self, length: np.ndarray, ids: list[int], members: list[int], before: np.ndarray, first: np.ndarray):
        n = len(ids)
        self.depth, self.conv, self.members = length.tolist(), list(ids), list(members)
        self.example, self.parent = list(range(n)), [-1] * n
        self.children, self.leaves, self.below = [0] * n, [0] * n, [0] * n
        self.top, self.up = list(range(n)), list(range(n))
        self.before, self.first = before, first  # text length up to each turn, where each path begins

    def _root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def _new(self, like: int, depth: int) -> int:
        for values, value in (
            (self.depth, depth), (self.conv, self.conv[like]), (self.members, 0), (self.example, self.example[like]),
            (self.parent, -1), (self.children, 0), (self.leaves, 0), (self.below, 0),
        ):
            values.append(value)
        return len(self.depth) - 1

    def _hang(self, child: int, under: int) -> None:
        self.parent[child] = under
        self.children[under] += 1
        self.leaves[under] += self.leaves[child] or 1
        self.members[under] += self.members[child]
        self.conv[under] = min(self.conv[under], self.conv[child])
        at = self.first[self.example[child]]
        chain = self.before[at + self.depth[child]] - self.before[at + self.depth[under]]
        self.below[under] += self.below[child] + (self.members[child] - 1) * int(chain)

    def merge(self, i: int, depth: int) -> None:
        """Join the components of paths ``i`` and ``i + 1``, which share ``depth`` turns."""
        a, b = self._root(i), self._root(i + 1)
        node = self.top[a]
        if self.depth[node] != depth:
            node = self._new(node, depth)
            self._hang(self.top[a], node)
        self._hang(self.top[b], node)
        self.up[b], self.top[a] = a, node


def _keys(turns: np.ndarray) -> list[bytes]:
    """A key for each prefix of one path, the empty one first."""
    keys = [bytes(16)]
    for turn in turns:
        keys.append(hashlib.blake2b(keys[-1] + turn.tobytes(), digest_size=16).digest())
    return keys


def _sha(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def _grow(part: int, ids: np.ndarray, turns: np.ndarray, first: np.ndarray, chars: np.ndarray) -> Iterator[pa.RecordBatch]:
    """All nodes of one partition's sorted conversations."""
    shared, length = shared_turns(turns, first), np.diff(first)
    copy = (shared == length[1:]) & (shared == length[:-1])
    start = np.flatnonzero(np.concatenate([[True], ~copy]))  # of each run of equal paths
    members = np.split(ids, start[1:])
    before = np.concatenate([[0], np.cumsum(chars)])
    forest = _Forest(length[start], [int(m[0]) for m in members], [len(m) for m in members], before, first[start])
    edges = shared[start[1:] - 1]
    for i in np.argsort(-edges, kind="stable").tolist():
        forest.merge(i, int(edges[i]))
    last = len(start) - 1
    top = forest.top[forest._root(0)]
    if forest.depth[top]:
        forest._hang(top, forest._new(top, 0))

    # Nodes on the first and the last path, which may go on in other partitions.
    keys, open_nodes = {}, set()
    for i in {0, last}:
        at = first[start[i]]
        keys[i] = _keys(turns[at : at + length[start[i]]])
        while i >= 0:
            open_nodes.add(i)
            i = forest.parent[i]

    depth, parent = np.array(forest.depth), np.array(forest.parent)
    conv, n, leaves = np.array(forest.conv), np.array(forest.members), np.maximum(forest.leaves, 1)
    is_open = np.zeros(len(depth), bool)
    is_open[list(open_nodes)] = True
    ends = [_sha(m.tolist()) if not is_open[i] else NO_MEMBERS for i, m in enumerate(members)]

    # Finished nodes: each branching or end, with the unbranched turns above it.
    done = np.flatnonzero(~is_open)
    step = depth[done] - depth[parent[done]]
    node = np.repeat(done, step)
    up = np.arange(len(node)) - np.repeat(np.cumsum(step) - step, step)  # turns above the node
    at, end = np.array(forest.first)[np.array(forest.example)[node]], depth[node]
    text = before[at + end] - before[at + end - up - 1]
    highest = up == depth[node] - depth[parent[node]] - 1
    from_open = highest & is_open[parent[node]]
    owner = {}
    for i, path in keys.items():
        while i >= 0:
            owner.setdefault(i, path)
            i = forest.parent[i]
    parent_keys = [owner[p][forest.depth[p]] if o else None for p, o in zip(parent[node].tolist(), from_open.tolist())]
    sha = np.array([*ends, *[NO_MEMBERS] * (len(depth) - len(ends))], object)
    blank = lambda kind: pa.nulls(len(node), kind)
    yield pa.record_batch(
        [
            pa.array(end - up),
            pa.array(conv[node]),
            pa.array(np.where(highest, conv[parent[node]], conv[node]), mask=from_open),
            pa.array(n[node]),
            pa.array(np.where(up == 0, np.array(forest.children)[node], 1)),
            pa.array(leaves[node]),
            pa.array(np.array(forest.below, np.int64)[node] + (n[node] - 1) * text),
            pa.array(np.where(up == 0, sha[node], NO_MEMBERS), pa.string()),
            blank(pa.binary()),
            pa.array(parent_keys, pa.binary()),
            pa.array(np.zeros(len(node), bool)),
            blank(pa.int64()),
            pa.array(np.full(len(node), part), pa.int32()),
            blank(pa.string()),
        ],
        FIELDS,
    )

    # Open paths, with the sums of what is finished below each node and hangs from it.
    sums: dict[bytes, list] = {}
    for i, path in keys.items():
        at = first[start[i]]
        for d, key in enumerate(path):
            sums[key] = [d, LAST, None, 0, 0, 0, 0, None, key, path[d - 1] if d else None, True, int(chars[at + d - 1]) if d else 0, part, None]
    for i in open_nodes:
        if i < len(members):  # its conversations end here
            row = sums[owner[i][forest.depth[i]]]
            row[1], row[3], row[13] = int(members[i][0]), len(members[i]), ",".join(map(str, members[i].tolist()))
    for i in done[is_open[parent[done]]].tolist():
        p = forest.parent[i]
        row = sums[owner[p][forest.depth[p]]]
        at = forest.first[forest.example[i]]
        chain = int(before[at + forest.depth[i]] - before[at + forest.depth[p]])
        row[1] = min(row[1], forest.conv[i])
        row[3] += forest.members[i]
        row[4] += 1
        row[5] += forest.leaves[i] or 1
        row[6] += forest.below[i] + (forest.members[i] - 1) * chain
    columns = list(zip(*sums.values()))
    yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, KINDS)], FIELDS)


LAST = 2**63 - 1  # above every conv_id
KINDS = [*[pa.int64()] * 7, pa.string(), pa.binary(), pa.binary(), pa.bool_(), pa.int64(), pa.int32(), pa.string()]
FIELDS = [f.split()[0] for f in FOREST.split(", ")]


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    held = [b for b in batches if b.num_rows]
    if not held:
        return
    rows = pa.Table.from_batches(held).combine_chunks()
    ids = rows["conv_id"].to_numpy()
    first = np.concatenate([[0], np.cumsum(rows["length"].to_numpy())])
    turns = rows["path"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)
    chars = rows["chars"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    yield from _grow(TaskContext.get().partitionId(), ids, turns, first, chars)


def _merge_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The open paths of all partitions as one tree: two paths for each partition."""
    nodes: dict[bytes, list] = {}
    for batch in batches:
        for depth, conv, n, children, leaves, saved, key, parent, chars in zip(*(batch[c].to_pylist() for c in OPEN)):
            node = nodes.setdefault(key, [depth, LAST, 0, 0, 0, 0, parent, chars])
            node[1] = min(node[1], conv)
            for i, more in enumerate((n, children, leaves, saved), 2):
                node[i] += more
    order = sorted(nodes, key=lambda k: -nodes[k][0])
    for key in order:
        depth, conv, n, _, leaves, saved, parent, chars = node = nodes[key]
        node[4] = leaves or 1
        if depth:
            node[5] = saved + (n - 1) * chars
            above = nodes[parent]
            above[1] = min(above[1], conv)
            above[2] += n
            above[3] += 1
            above[4] += node[4]
            above[5] += node[5]
    for i in range(0, len(order), 10_000):
        some = [(*nodes[k][:6], nodes[nodes[k][6]][1] if nodes[k][0] else None, k) for k in order[i : i + 10_000]]
        kinds = [*[pa.int64()] * 7, pa.binary()]
        yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*some), kinds)], MERGED)


OPEN = ["depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "key", "parent_key", "chars"]
MERGED = ["depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "parent_conv_id", "key"]


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash over the lists of ids of each key, which come in order, one after the other."""
    now, state = None, None
    for batch in batches:
        found = []
        for key, ends in zip(batch["key"].to_pylist(), batch["ends"].to_pylist()):
            if key == now:
                state.update(b",")
            else:
                if state:
                    found.append((now, state.hexdigest()))
                now, state = key, hashlib.sha256()
            state.update(ends.encode())
        if found:
            yield pa.record_batch([pa.array(c) for c in zip(*found)], ["key", "sha"])
    if state:
        yield pa.record_batch([pa.array([now]), pa.array([state.hexdigest()])], ["key", "sha"])


def prefix_trie(paths: DataFrame) -> DataFrame:
    """Every distinct prefix of the conversations ``paths (conv_id, path, chars)``, as
    ``turn_paths`` gives them: two hashes for each turn, and its text length.

    A node of depth d is a distinct sequence of d first turns, its members the conversations
    that begin with it. Returns per node ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes in its subtree), ``saved_tokens`` (what storing each
    prefix once saves in its subtree, in characters) and ``ends_sha256`` (of the members
    with d turns: ids ascending, comma-joined).

    Conversations without turns are members of the root. A repeated conv_id counts each
    time; rows without one are left out. No conversations, no nodes. The turns of one
    conversation (20 bytes each) must fit a task; a group of copies need not."""
    steps = Steps(paths.sparkSession, "prefix-trie")
    paths = paths.where("conv_id is not null").select("conv_id", "path", "chars", F.size("chars").alias("length"))
    paths = steps.write(paths, "paths")
    turns = paths.agg(F.sum("length")).first()[0]
    if turns is None:
        return paths.sparkSession.createDataFrame([], NODE).select(*RESULT)
    parts = max(turns // TURNS + 1, int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = paths.repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    forest = steps.write(ordered.mapInArrow(_forests, FOREST), "forest")

    rest = forest.where("open")
    kinds = "depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, parent_conv_id long, key binary"
    merged = rest.select(*OPEN).repartition(1).mapInArrow(_merge_open, kinds)
    ending = rest.where("ends is not null").select("key", "part", "ends")
    hashed = ending.repartition("key").sortWithinPartitions("key", "part").mapInArrow(_hash_ends, "key binary, sha string")
    merged = small(steps.write(merged.join(hashed, "key", "left"), "merged"))

    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    closed = forest.where("not open").join(above, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    open_nodes = merged.withColumn("ends_sha256", F.coalesce("sha", F.lit(NO_MEMBERS)))
    return closed.select(*RESULT).unionByName(open_nodes.select(*RESULT))


RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
