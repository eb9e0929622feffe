"""Shared openings of conversations, as the nodes of a prefix trie.

A conversation is a path of turns, and each distinct run of first turns is a
node.  Equal paths are counted together first, however many conversations take
them.  The distinct paths are then dealt out in order, so that every task holds
runs of paths that begin alike.  Each run becomes one shard: its turns get
dense numbers, its nodes are packed into a double array (the children of the
node in cell s lie in the cells ``base[s] + number`` whose ``check`` is s), and
walks through the array gather the figures of each node.

Only nodes on the first and the last path of a shard can lie in other shards
too.  Their figures are merged over all shards.  What such a node counted more
than once is taken off again, by adding up along those paths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretap.llm.tables import broadcast_if_small, saved, text_or_empty

#: Turns that a shard holds before the next one begins.
SHARD_TURNS = 200_000
#: Range of conversation ids that are listed in one row.
ID_RANGE = 1000
BLANK = r"[^\x20\x09-\x0D]+"
NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, words long, node binary, above binary, line binary, counted boolean"
)


def conversation_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path) from rows of conv_id, turn, role and text.

    A path lists the conversation's turns by ``turn``, nulls first, and turns
    of equal number by role and then by a hash of the text.  A turn is known
    by 128 bits hashed from its role and text, and has its number of words.  A
    null role or text counts as empty, rows that repeat are turns of their own,
    and rows without a conv_id are left out.  Other columns are not read.
    """
    role, text = text_or_empty("role"), text_or_empty("text")
    known = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(
            F.col("turn").alias("turn"), role.alias("role"), F.xxhash64(role, text).alias("a"),
            F.xxhash64(F.lit(1), role, text).alias("b"), F.regexp_count(text, F.lit(BLANK)).alias("words"),
        ).alias("turn"),
    )
    ordered = known.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t["a"], t["b"], t["words"])).alias("path"))


class DoubleArray:
    """A trie over rows of turn numbers, which lie in ``codes`` from ``starts`` on."""

    def __init__(self, starts: np.ndarray, lengths: np.ndarray, codes: np.ndarray):
        self.starts, self.lengths, self.codes = starts, lengths, codes
        self.base = np.zeros(2 * len(codes) + 2, dtype=np.int64)
        self.check = np.full(len(self.base), -1, dtype=np.int64)
        self.check[0] = 0
        self.lowest_free = 1
        self.levels = [np.zeros(1, dtype=np.int64)]
        kinds = int(codes.max(initial=0)) + 1
        at, rows, depth = np.zeros(len(starts), dtype=np.int64), np.flatnonzero(lengths), 0
        while len(rows):
            pairs, place = np.unique(at[rows] * kinds + codes[starts[rows] + depth], return_inverse=True)
            cells = self._add(pairs // kinds, pairs % kinds)
            self.levels.append(cells)
            at[rows] = cells[place]
            depth += 1
            rows = rows[lengths[rows] > depth]

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, dtype=np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, dtype=np.int64)])

    def _fitting(self, labels: np.ndarray) -> int:
        """The first base at which all ``labels`` fall on free cells."""
        apart, at = labels - labels[0], self.lowest_free
        step = max(1, (1 << 16) // len(labels))
        while True:
            self._grow(at + step + int(apart[-1]) + 1)
            free = at + np.flatnonzero(self.check[at : at + step] < 0)
            fits = free[(self.check[free[:, None] + apart] < 0).all(axis=1)]
            if len(fits):
                return int(fits[0] - labels[0])
            at += step

    def _add(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Cells for the children ``labels`` of ``parents``, both sorted by parent and label."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(first, append=len(parents))
        for at, size in zip(first[sizes > 1], sizes[sizes > 1]):
            base = self._fitting(labels[at : at + size])
            self.base[parents[at]] = base
            self.check[base + labels[at : at + size]] = parents[at]
        alone = first[sizes == 1]
        self._grow(self.lowest_free + int((self.check >= 0).sum()) + len(alone) + 1)
        free = self.lowest_free + np.flatnonzero(self.check[self.lowest_free :] < 0)
        self.base[parents[alone]] = free[: len(alone)] - labels[alone]
        self.check[free[: len(alone)]] = parents[alone]
        self.lowest_free = int(free[len(alone)]) if len(alone) < len(free) else len(self.check)
        return self.base[parents] + labels

    def walk(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth, the rows that reach it and the cells in which they are."""
        at, rows, depth = np.zeros(len(self.starts), dtype=np.int64), np.arange(len(self.starts)), 0
        while len(rows):
            yield rows, at[rows]
            rows = rows[self.lengths[rows] > depth]
            cells = self.base[at[rows]] + self.codes[self.starts[rows] + depth]
            if (self.check[cells] != at[rows]).any():
                raise ValueError("a path left the trie")
            at[rows] = cells
            depth += 1


def _dense(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Numbers from 0 that are equal where both keys are."""
    order = np.lexsort((b, a))
    new = (np.diff(a[order], prepend=a[order][:1]) != 0) | (np.diff(b[order], prepend=b[order][:1]) != 0)
    out = np.empty(len(a), dtype=np.int64)
    out[order] = np.cumsum(new)
    return out


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[list[list]]:
    """Runs of distinct paths: [a, b, words, conversations, smallest id, hash of the ids] each."""
    held, turns, last = [], 0, None
    for batch in batches:
        paths = batch.column("path")
        ends = np.concatenate([[0], np.cumsum(paths.value_lengths().to_numpy(zero_copy_only=False))]).astype(int)
        a, b, words = (paths.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(3))
        rows = zip(*(batch.column(c).to_pylist() for c in ("key", "n", "low", "ids")))
        for i, (key, n, low, ids) in enumerate(rows):
            if key == last:
                held[-1][3] += n
                held[-1][5].update(f",{ids}".encode())
                continue
            if turns >= most:
                yield held
                held, turns = [], 0
            part = slice(ends[i], ends[i + 1])
            held.append([a[part], b[part], words[part], n, low, hashlib.sha256(ids.encode())])
            turns, last = turns + ends[i + 1] - ends[i], key
    if held:
        yield held


def _path_names(a: np.ndarray, b: np.ndarray) -> list[bytes]:
    """A key for each node of a path, from the root on."""
    running = hashlib.blake2b(digest_size=16)
    names = [running.digest()]
    for turn in np.stack([a, b], axis=1):
        running.update(turn.tobytes())
        names.append(running.digest())
    return names


def shard_nodes(paths: list[list]) -> pa.RecordBatch:
    """The nodes of one shard; those on its first and last path with their keys."""
    a, b, words = (np.concatenate([p[k] for p in paths]) for k in range(3))
    lengths = np.array([len(p[0]) for p in paths])
    starts = np.cumsum(lengths) - lengths
    trie = DoubleArray(starts, lengths, _dense(a, b))
    members, lowest = np.array([p[3] for p in paths]), np.array([p[4] for p in paths])
    size = len(trie.check)
    n, low = np.zeros(size, dtype=np.int64), np.full(size, np.iinfo(np.int64).max)
    own_words, children, leaves, saved_tokens = (np.zeros(size, dtype=np.int64) for _ in range(4))
    ends, edges = {}, ([], [])
    for depth, (rows, cells) in enumerate(trie.walk()):
        np.add.at(n, cells, members[rows])
        np.minimum.at(low, cells, lowest[rows])
        if depth:
            own_words[cells] = words[starts[rows] + depth - 1]
        done = lengths[rows] == depth
        ends.update((cell, paths[row][5].hexdigest()) for row, cell in zip(rows[done].tolist(), cells[done].tolist()))
        for edge, row in zip(edges, (0, len(paths) - 1)):
            edge.extend(cells[rows == row].tolist())
    for level in reversed(trie.levels):
        leaves[level] += children[level] == 0
        saved_tokens[level] += (n[level] - 1) * own_words[level]
        if level[0]:
            for total, part in ((children, 1), (leaves, leaves[level]), (saved_tokens, saved_tokens[level])):
                np.add.at(total, trie.check[level], part)
    names = [_path_names(*paths[row][:2]) for row in (0, -1)]
    named = dict(zip(edges[0] + edges[1], names[0] + names[1]))
    depths = np.repeat(np.arange(len(trie.levels)), [len(level) for level in trie.levels])
    inner = np.concatenate(trie.levels)
    kept = ~np.isin(inner, list(named))
    inner, depths = inner[kept], depths[kept]
    lines = edges[:1] if len(paths) == 1 else edges
    cells = np.concatenate([inner, *lines]).astype(np.int64)
    line = [None] * len(inner) + [names[k][-1] for k, edge in enumerate(lines) for _ in edge]
    counted = [True] * (len(inner) + len(edges[0])) + [cell not in set(edges[0]) for edge in lines[1:] for cell in edge]
    depth = np.concatenate([depths, *[np.arange(len(edge)) for edge in lines]]).astype(np.int64)
    above = trie.check[cells]
    top = cells == 0
    return pa.record_batch(
        [
            pa.array(low[cells]), pa.array(depth), pa.array(low[above], mask=top), pa.array(n[cells]), pa.array(children[cells]),
            pa.array(leaves[cells]), pa.array(saved_tokens[cells]), pa.array([ends.get(c) for c in cells.tolist()], pa.string()),
            pa.array(own_words[cells]), pa.array([named.get(c) for c in cells.tolist()], pa.binary()),
            pa.array([None if t else named.get(c) for c, t in zip(above.tolist(), top)], pa.binary()),
            pa.array(line, pa.binary()), pa.array(counted),
        ],
        names=[field.split()[0] for field in NODES.split(", ")],
    )


def merge_shared(edges: DataFrame) -> DataFrame:
    """One row per node on the shards' edges, with figures as if all shards were one.

    A node in s shards was counted s times by the nodes above it.  The s - 1
    times too many are put on one of the edge paths that hold the node and
    summed along it, so each node above it gets them once.
    """

    def total(name: str):
        return F.sum(F.when(F.col("counted"), F.col(name)))

    own = edges.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("above").alias("above"),
        total("n_convs").alias("n_convs"), total("n_children").alias("n_children"), total("n_leaves").alias("n_leaves"),
        total("saved_tokens").alias("saved_tokens"), F.max("ends_sha256").alias("ends_sha256"),
        F.min("line").alias("home"), (F.count_if("counted") - 1).alias("again"),
        ((F.count_if("counted") - 1) * F.first("words")).alias("again_words"),
        F.when(total("n_children") > 0, F.count_if(F.col("counted") & (F.col("n_children") == 0))).otherwise(0).alias("no_leaves"),
    )
    own = saved(own, "trie-edges")
    upward = Window.partitionBy("line").orderBy(F.desc("depth"))
    placed = edges.select("line", "depth", "node").join(own.select("node", "home", "again", "again_words", "no_leaves"), "node")

    def here(name: str):
        return F.when(F.col("line") == F.col("home"), F.col(name)).otherwise(0)

    below = placed.select(
        "node", F.sum(here("again_words")).over(upward).alias("more_saved"), F.sum(here("no_leaves")).over(upward).alias("no_leaves"),
        F.lag(here("again"), 1, 0).over(upward).alias("same_children"),
    )
    fixes = below.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("more_saved", "no_leaves", "same_children")])
    return own.drop("no_leaves").join(fixes, "node").select(
        "node", "above", "conv_id", "depth", "n_convs", (F.col("n_children") - F.col("same_children")).alias("n_children"),
        (F.col("n_leaves") - F.col("no_leaves")).alias("n_leaves"), (F.col("saved_tokens") + F.col("more_saved")).alias("saved_tokens"),
        "ends_sha256",
    )


def prefix_nodes(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct run of first turns of the conversations in ``paths`` (conv_id, path).

    conv_id (the smallest conversation that begins so), depth (number of
    turns; 0 is the root, where all begin), parent_conv_id, n_convs,
    n_children, n_leaves (childless nodes at or below it), saved_tokens (words
    that need no second reading if shared turns are read once, at or below it)
    and ends_sha256 (of the ids of the conversations that end there, in order,
    comma-joined).  An empty path ends at the root.  Each conv_id must occur
    once.  Without conversations there are no nodes.  A shard holds whole
    paths, so a single conversation must fit in a task's memory, at 20 bytes a turn.
    """
    listed = F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    counted = paths.groupBy("path", F.floor(F.col("conv_id") / ID_RANGE).alias("part")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("low"), listed
    )
    ordered = counted.repartitionByRange("path").sortWithinPartitions("path", "part").select("path", F.xxhash64("path").alias("key"), "n", "low", "ids")

    def tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, shard_turns):
            yield shard_nodes(shard)

    nodes = saved(ordered.mapInArrow(tries, NODES), "trie-nodes")
    shared = saved(merge_shared(nodes.where("node is not null")), "trie-shared")
    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = nodes.where("node is null")
    parents = broadcast_if_small(shared.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id")))
    below = inner.where("above is not null").drop("parent_conv_id").join(parents, "above")
    top = shared.join(parents, "above", "left")
    columns = ["conv_id", "depth", "parent_conv_id", *figures]
    found = inner.where("above is null").select(columns).union(below.select(columns)).union(top.select(columns))
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
