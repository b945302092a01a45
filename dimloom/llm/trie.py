"""The prefix tree of conversations: which of them start alike, and what that saves.

Every distinct start of a conversation is a node.  Conversations that are equal count as one
from the start.  The distinct ones are sorted and cut into shards of consecutive ones, so a
shard holds the nodes below some prefixes and shares only those above its first and its last
conversation with its neighbours.  Each shard numbers its turns densely, packs its nodes into
a double array (``base[node] + turn`` is the child's place, ``check`` of that place is the
node) and sums up its nodes by walking all its conversations through it side by side.  The
shared upper nodes, a few paths per shard, are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"
#: Length of a turn's key in a path.
KEY = 32
FREE = -1


class DoubleArray:
    """A tree over dense edge numbers in two arrays; the root is at place 0."""

    def __init__(self, parent: np.ndarray, edge: np.ndarray):
        """``parent[i] < i`` and ``edge[i]`` describe node ``i``; node 0 is the root."""
        size = len(parent) + int(edge.max(initial=0)) + 1
        self.base, self.check = np.zeros(size, np.int64), np.full(size, FREE)
        self.place = np.zeros(len(parent), np.int64)
        self.check[0], self._first = 0, 1
        order = np.argsort(parent[1:], kind="stable") + 1
        cuts = np.flatnonzero(np.diff(parent[order])) + 1
        for children in np.split(order, cuts) if len(order) else []:
            edges, at = edge[children], self.place[parent[children[0]]]
            self.base[at] = base = self._fit(edges)
            self.place[children] = base + edges
            self.check[base + edges] = at

    def _fit(self, edges: np.ndarray) -> int:
        """The first base at which all edges fall on free places."""
        while self._first < len(self.check) and self.check[self._first] != FREE:
            self._first += 1
        least, start = int(edges.min()), self._first
        while True:
            need = start + int(edges.max()) - least + 4096
            if need > len(self.check):
                more = max(need, 2 * len(self.check)) - len(self.check)
                self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, FREE))
            tries = start + np.flatnonzero(self.check[start : start + 4096] == FREE)
            for e in edges:
                tries = tries[self.check[tries - least + e] == FREE]
            if len(tries):
                return int(tries[0]) - least
            start += 4096

    def step(self, places: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """The children of ``places`` over ``edges``, or -1 where there is none."""
        to = self.base[places] + edges
        inside = (to > 0) & (to < len(self.check))
        return np.where(inside & (self.check[np.where(inside, to, 0)] == places), to, FREE)


def _nodes(paths: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Parent and edge of each node of sorted distinct paths, and all edges of the paths with each path's offset."""
    lengths = np.array([len(p) // KEY for p in paths])
    offsets = np.append(0, np.cumsum(lengths))
    turns = np.frombuffer("".join(paths).encode(), f"S{KEY}") if offsets[-1] else np.zeros(0, f"S{KEY}")
    _, first, edges = np.unique(turns, return_index=True, return_inverse=True)
    edges = np.argsort(np.argsort(first))[edges]  # numbered as they come up, so that siblings lie close together
    parent, edge, stack, last = [0], [0], [0], edges[:0]
    for a, b in zip(offsets, offsets[1:]):
        own = edges[a:b]
        n = min(len(own), len(last))
        differ = np.flatnonzero(own[:n] != last[:n])
        shared = int(differ[0]) if len(differ) else n
        del stack[shared + 1 :]
        for e in own[shared:].tolist():
            parent.append(stack[-1])
            edge.append(e)
            stack.append(len(parent) - 1)
        last = own
    return np.array(parent), np.array(edge), edges, offsets


def _shard(table: pa.Table, shard: int) -> pa.RecordBatch:
    """All nodes of one shard; those that neighbours may share are open and carry their keys."""
    paths = table.column("path").to_pylist()
    n, ends = table.column("n").to_numpy(), table.column("ends").to_pylist()
    ids, conv = np.unique(table.column("conv_id").to_numpy(), return_inverse=True)
    words = table.column("words").combine_chunks().flatten().to_numpy()
    parent, edge, edges, offsets = _nodes(paths)
    tree = DoubleArray(parent, edge)
    size, place = len(tree.check), tree.place
    members, least, depth, weight = np.zeros(size, np.int64), np.full(size, len(ids)), np.zeros(size, np.int64), np.zeros(size, np.int64)
    ending, at, rows = np.full(size, FREE), np.zeros(len(paths), np.int64), np.arange(len(paths))
    open_nodes: list[list[int]] = [[0], [0]]
    for d in range(int(np.diff(offsets).max()) + 1):
        if d:
            rows = rows[offsets[rows] + d <= offsets[rows + 1]]
            turn = offsets[rows] + d - 1
            at[rows] = tree.step(at[rows], edges[turn])
            weight[at[rows]], depth[at[rows]] = words[turn], d
            for side, row in enumerate((0, len(paths) - 1)):
                if offsets[row] + d <= offsets[row + 1]:
                    open_nodes[side].append(int(at[row]))
        np.add.at(members, at[rows], n[rows])
        np.minimum.at(least, at[rows], conv[rows])
        done = rows[offsets[rows] + d == offsets[rows + 1]]
        ending[at[done]] = done

    is_open = np.zeros(size, bool)
    is_open[open_nodes[0] + open_nodes[1]] = True
    children, leaves, saved = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size, np.int64)
    order = place[np.argsort(-depth[place], kind="stable")]
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        closed = level[~is_open[level]]
        leaves[closed] += children[closed] == 0
        saved[closed] += (members[closed] - 1) * weight[closed]
        for total, part in ((children, np.ones(len(closed), np.int64)), (leaves, leaves[closed]), (saved, saved[closed])):
            np.add.at(total, tree.check[closed], part)

    keys: dict[int, bytes] = {}
    lines = []
    for side, (row, nodes) in enumerate(zip((0, len(paths) - 1), open_nodes)):
        key = b""
        for d, x in enumerate(nodes):
            above, key = key, hashlib.md5(key + paths[row][KEY * (d - 1) : KEY * d].encode() if d else b"").digest()
            # What both paths pass counts on the first only.
            lines.append((x, 2 * shard + side, key, above or None, x not in keys))
            keys.setdefault(x, key)
    closed = place[~is_open[place]]
    up = tree.check[closed]
    x = np.append(closed, np.array([i[0] for i in lines]))
    counts = np.append(np.ones(len(closed), np.int64), np.array([i[4] for i in lines], np.int64))
    return pa.record_batch({
        "path": pa.array([None] * len(closed) + [i[1] for i in lines], pa.int64()),
        "key": pa.array([None] * len(closed) + [i[2] for i in lines], pa.binary()),
        "above": pa.array([keys.get(i) for i in up.tolist()] + [i[3] for i in lines], pa.binary()),
        "conv_id": pa.array(ids[least[x]]), "depth": pa.array(depth[x]),
        "parent_conv_id": pa.array(ids[np.append(least[up], np.zeros(len(lines), np.int64))], mask=np.append(is_open[up], np.ones(len(lines), bool))),
        "words": pa.array(weight[x]), "n_convs": pa.array(members[x] * counts), "n_children": pa.array(children[x] * counts),
        "n_leaves": pa.array(leaves[x] * counts), "saved_tokens": pa.array(saved[x] * counts),
        "ends": pa.array([ends[i] if i >= 0 else None for i in ending[x].tolist()], pa.string())})


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per sequence: how many conversations it has, the least id, and the digest of all ids; rows arrive sorted."""
    last, n, least, digest = None, 0, None, hashlib.sha256()
    for batch in batches:
        out = []
        for sequence, conv in zip(*(c.to_pylist() for c in batch.columns)):
            if sequence != last:
                if n:
                    out.append((last, n, least, digest.hexdigest()))
                last, n, least, digest = sequence, 0, conv, hashlib.sha256()
            digest.update(f",{conv}".encode() if n else str(conv).encode())
            n += 1
        yield _rows(out)
    yield _rows([(last, n, least, digest.hexdigest())] if n else [])


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[i] for r in rows], k) for i, k in enumerate((pa.string(), pa.int64(), pa.int64(), pa.string()))], names=["sequence", "n", "conv_id", "ends"])


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of all conversations, the root included.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; turns follow each other by
    ``turn``, null first, and a null role or text is an empty one.  ``conversations`` may
    list further ``conv_id``, for conversations without any turn.  Rows without a
    ``conv_id`` belong to no conversation and are left out; other columns are not looked at.

    A node is known by ``conv_id``, the least conversation that starts with it, and its
    ``depth`` in turns.  ``parent_conv_id`` is its parent's ``conv_id``; ``n_convs`` counts the
    conversations that start with it, ``n_children`` the different turns that follow it,
    ``n_leaves`` the nodes below or at it that nothing follows.  ``saved_tokens`` is how many
    words need not be read again below or at it if equal starts are read once.
    ``ends_sha256`` is the digest of the ids, ascending and joined by commas, of the
    conversations that end there.  Without any conversation there is no node."""
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("key"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    # Nulls, which stand for no turn, are not collected.
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    place = scratch_path(spark, "conversation-paths")
    path = F.array_join("turns.key", "")
    whole.select("conv_id", F.sha2(path, 256).alias("sequence"), path.alias("path"), F.col("turns.words").alias("words")).write.parquet(f"{place}/all")
    stored = spark.read.parquet(f"{place}/all")
    members = (stored.select("sequence", "conv_id").repartition("sequence").sortWithinPartitions("sequence", "conv_id")
               .mapInArrow(_ends, "sequence string, n long, conv_id long, ends string"))
    distinct = stored.groupBy("sequence").agg(F.min_by(F.struct("path", "words"), "conv_id").alias("s")).select("sequence", "s.*")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if b.num_rows]
        if found:
            yield _shard(pa.Table.from_batches(found), TaskContext.get().partitionId())

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = "path long, key binary, above binary, conv_id long, depth long, parent_conv_id long, words long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
    (distinct.join(members, "sequence").drop("sequence").repartitionByRange(shards, "path").sortWithinPartitions("path")
     .mapInArrow(build, kind).write.parquet(f"{place}/nodes"))
    nodes = spark.read.parquet(f"{place}/nodes")
    return _merged(nodes).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def _merged(nodes: DataFrame) -> DataFrame:
    """Closed nodes as they are, and the open ones of all shards merged by key."""
    shared = nodes.filter("key is not null")
    sums = {c: F.sum(c).alias(c) for c in ("n_convs", "n_children")}
    upper = shared.groupBy("key").agg(
        *(F.max(c).alias(c) for c in ("above", "depth", "words", "ends")), F.min("conv_id").alias("conv_id"), F.min("path").alias("owner"), *sums.values())
    followed = upper.groupBy(F.col("above").alias("key")).agg(F.count("*").alias("more"))
    upper = upper.join(followed, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))).drop("more")
    # Each open node adds its own part on one path only; what lies below a node is then the
    # rest of every path that passes it.
    own = upper.select("key", "owner", (F.col("n_children") == 0).cast("long").alias("leaf"), F.when(F.col("depth") > 0, (F.col("n_convs") - 1) * F.col("words")).otherwise(0).alias("saved"))
    here = F.col("path") == F.col("owner")
    below = Window.partitionBy("path").orderBy(F.desc("depth"))
    parts = shared.join(own, "key").select(
        "key", F.sum(F.col("n_leaves") + F.when(here, F.col("leaf")).otherwise(0)).over(below).alias("n_leaves"),
        F.sum(F.col("saved_tokens") + F.when(here, F.col("saved")).otherwise(0)).over(below).alias("saved_tokens"))
    totals = parts.groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    names = upper.select(F.col("key").alias("above"), F.col("conv_id").alias("upper_conv_id"))
    columns = ["above", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    every = nodes.filter("key is null").select(*columns).unionByName(upper.join(totals, "key").withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns))
    return every.join(names, "above", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "upper_conv_id"))
