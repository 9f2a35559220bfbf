"""Shared beginnings of conversations: a prefix trie from sorted sequences of turns.

Sorted conversations that begin alike lie side by side. A sparse table over the common prefix
lengths of neighbours gives the smallest of any stretch at once, so every prefix of every
conversation finds the first and last conversation that share it by two binary searches, each
on its own. The sorted rows lie in ranges, one to a task; what reaches across their borders is
put together afterwards.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir, shared_folder, ship_package

#: Turns that one task sorts and searches.
TURNS_PER_RANGE = 1_000_000
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
PARTS = (
    "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,"
    " part int, open binary, open_parent binary, ends_sha256 string, ends string"
)


class SparseMin:
    """Smallest value of any stretch, from the smallest of all stretches of 1, 2, 4, … values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 * (half := 1 << len(self.levels) - 1) <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Smallest value from ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level).tolist():
            at = level == k
            found[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << k) + 1])
        return found

    def extents(self, at: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far rows reach left and right while values between neighbours stay >= ``least``.

        Value ``i`` stands between rows ``i - 1`` and ``i``.
        """
        left, right = at.copy(), at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            step, low = 1 << k, self.levels[k]
            begin = left - step + 1
            left -= step * ((begin > 0) & (low[np.maximum(begin, 0)] >= least))
            begin = right + 1
            right += step * ((begin < len(low)) & (low[np.minimum(begin, len(low) - 1)] >= least))
        return left, right


def common_prefixes(keys: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of turns that each sequence shares with the one before it; 0 for the first.

    ``keys`` holds the turns of all sequences, and ``ends`` where each sequence ends.
    """
    sizes = np.diff(ends, prepend=0)
    shorter = np.minimum(sizes, np.concatenate([[0], sizes[:-1]]))
    begins = ends - sizes
    depth = np.arange(shorter.sum()) - np.repeat(np.cumsum(shorter) - shorter, shorter)
    same = np.all(keys[np.repeat(begins, shorter) + depth] == keys[np.repeat(np.concatenate([[0], begins[:-1]]), shorter) + depth], axis=1)
    found = shorter.copy()
    row = np.repeat(np.arange(len(ends)), shorter)
    np.minimum.at(found, row[~same], depth[~same])
    return found


def _prefix_digests(keys: np.ndarray) -> list[bytes]:
    """A digest of the first 0, 1, 2, … turns."""
    digest = hashlib.sha256()
    found = [digest.digest()]
    for turn in keys:
        digest.update(turn.tobytes())
        found.append(digest.digest())
    return found


def nodes_of_range(part: int, ids: np.ndarray, sizes: np.ndarray, keys: np.ndarray, chars: np.ndarray, before: int, after: int) -> pa.RecordBatch:
    """The nodes of one range of sorted conversations.

    ``before`` and ``after`` count the turns that the first and last conversation share with
    the neighbours outside, -1 without a neighbour. Nodes that go on outside carry a digest in
    ``open``, their sums are those of this range, and each child, leaf and text is counted in
    the range where it begins or, for leaves, ends.
    """
    n, ends = len(ids), np.cumsum(sizes)
    shared = common_prefixes(keys, ends)
    shared[0] = before
    following = np.append(shared[1:], after)
    low = SparseMin(shared)
    # Every prefix of every conversation is a candidate, the empty one included.
    row = np.repeat(np.arange(n), sizes + 1)
    first_candidate = ends - sizes + np.arange(n)
    depth = np.arange(len(row)) - first_candidate[row]
    left, right = low.extents(row, depth)
    smallest = SparseMin(ids).between(left, right)
    is_open = ((left == 0) & (before >= depth)) | ((right == n - 1) & (after >= depth))
    node = np.flatnonzero(left == row)
    l, r, d = left[node], right[node], depth[node]

    text = np.concatenate([[0], np.cumsum(chars)])
    begins = ends - sizes
    total = text[ends] - text[begins]
    own_text = total - (text[begins + np.maximum(shared, 0)] - text[begins])
    upto = lambda values: np.concatenate([[0], np.cumsum(values)])
    totals, owns, leaves = upto(total), upto(own_text), upto(following < sizes)
    above = text[begins[l] + np.maximum(d - 1, 0)] - text[begins[l]]
    counted_above = text[begins[l] + np.maximum(np.maximum(d - 1, shared[l]), 0)] - text[begins[l]]
    saved = (totals[r + 1] - totals[l]) - (r - l + 1) * above - (owns[r + 1] - owns[l + 1]) - (total[l] - counted_above)
    # A row begins a child of a node where it leaves its neighbour at the node's depth.
    branches = np.sort((shared * n + np.arange(n))[(sizes > shared) & (shared >= 0)])
    children = np.searchsorted(branches, d * n + r, "right") - np.searchsorted(branches, d * n + l, "right")
    children += (sizes[l] > d) & (shared[l] <= d)

    # Conversations that end at a node are its first members, in ascending order of id.
    run_end = np.append(np.flatnonzero((shared[1:] < sizes[1:]) | (sizes[1:] > sizes[:-1])) + 1, n)
    last_equal = run_end[np.searchsorted(run_end, l, "right")]
    ended = sizes[l] == d
    names = ids.astype(str)
    names_of_open = {}
    for edge, reach in ((0, before), (n - 1, after)):
        at = range(first_candidate[edge], first_candidate[edge] + reach + 1)
        names_of_open.update(zip([(left[i], depth[i]) for i in at], _prefix_digests(keys[begins[edge] : ends[edge]])))
    name = lambda i: names_of_open[left[i], depth[i]] if is_open[i] else None
    listed = [",".join(names[a:b]) if e else None for a, b, e in zip(l.tolist(), last_equal.tolist(), ended.tolist())]
    node_open = is_open[node]
    parent = np.maximum(node - 1, 0)
    has_parent, parent_open = d > 0, is_open[parent] & (d > 0)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(d),
            pa.array(smallest[node]),
            pa.array(smallest[parent], mask=~has_parent | parent_open),
            pa.array(r - l + 1),
            pa.array(children),
            pa.array(leaves[r + 1] - leaves[l]),
            pa.array(saved),
            pa.array(np.full(len(node), part, np.int32)),
            pa.array([name(i) for i in node.tolist()], pa.binary()),
            pa.array([name(i) if o else None for i, o in zip(parent.tolist(), parent_open.tolist())], pa.binary()),
            pa.array([None if o else hashlib.sha256((x or "").encode()).hexdigest() for x, o in zip(listed, node_open.tolist())], pa.string()),
            pa.array([x if o else None for x, o in zip(listed, node_open.tolist())], pa.string()),
        ],
        [column.split()[0] for column in PARTS.split(", ")],
    )


def _columns(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
    table = [b for b in batches if b.num_rows]
    if not table:
        return None
    keys, chars = [b.column("keys") for b in table], [b.column("chars") for b in table]
    return (
        np.concatenate([b.column("conv_id").to_numpy() for b in table]),
        np.concatenate([np.diff(c.offsets.to_numpy()) for c in chars]).astype(np.int64),
        np.concatenate([k.flatten().to_numpy() for k in keys]).reshape(-1, 2),
        np.concatenate([c.flatten().to_numpy() for c in chars]).astype(np.int64),
    )


def _nodes(batches: Iterator[pa.RecordBatch], borders: dict[int, tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    if columns := _columns(batches):
        yield nodes_of_range(part, *columns, *borders[part])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last sequence of a range."""
    first = last = None
    for batch in batches:
        if batch.num_rows:
            first = first if first is not None else batch.column("keys").slice(0, 1)
            last = batch.column("keys").slice(batch.num_rows - 1, 1)
    if first is not None:
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), first, last], ["part", "first", "last"])


def _borders(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """For each range, the turns shared across its lower and upper border; -1 without neighbour."""
    edges = ordered.select("keys").mapInArrow(_edges, "part int, first array<long>, last array<long>")
    # One row for each range.
    edges = edges.withColumn("neighbour", F.lag("last").over(Window.orderBy("part")))
    different = F.array_position(F.zip_with("first", "neighbour", lambda x, y: F.coalesce(x != y, F.lit(True))), True)
    shorter = F.least(F.size("first"), F.size("neighbour"))
    same = F.when(different > 0, F.least(different - 1, shorter)).otherwise(shorter)
    rows = edges.select("part", F.when(F.col("neighbour").isNotNull(), F.floor(same / 2)).alias("shared")).orderBy("part").collect()
    shared = [-1 if r.shared is None else int(r.shared) for r in rows] + [-1]
    return {r.part: (shared[i], shared[i + 1]) for i, r in enumerate(rows)}


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One checksum for each node, over its lists of ids from range to range."""
    current, digest = None, None
    done: list[tuple[bytes, int, str]] = []
    for batch in batches:
        for name, depth, ends in zip(*(batch.column(c).to_pylist() for c in ("open", "depth", "ends"))):
            if current != (name, depth):
                if current:
                    done.append((*current, digest.hexdigest()))
                current, digest = (name, depth), hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
    if current:
        done.append((*current, digest.hexdigest()))
    names, depths, sums = zip(*done) if done else ((), (), ())
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(depths, pa.int64()), pa.array(sums, pa.string())], ["open", "depth", "ends_sha256"])


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: ``conv_id``, ``keys`` (two hashes a turn) and ``chars``."""
    hashed = turns.select(
        "conv_id",
        F.struct(
            "turn",
            F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("a"),
            F.xxhash64(F.lit(1), F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))).alias("b"),
            F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
        ).alias("turn"),
    )
    sequences = hashed.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    if conversations is not None:
        sequences = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(sequences, "conv_id", "left")
    turns = F.coalesce("turns", F.array().cast("array<struct<turn: long, a: long, b: long, chars: int>>"))
    return sequences.select(
        "conv_id", F.flatten(F.transform(turns, lambda t: F.array(t.a, t.b))).alias("keys"), F.transform(turns, lambda t: t.chars).alias("chars")
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn`` (a number; NULL comes first), ``role`` and ``text``.
    NULL roles and texts count as empty, turns of equal number follow an order of their own
    that is always the same, and rows without a ``conv_id`` are left out. ``conversations`` may
    list further ``conv_id`` that have no turns. Without any conversation there is no row.

    A row has the node's smallest member ``conv_id``, its ``depth``, its parent's smallest
    member, ``n_convs`` members, ``n_children``, ``n_leaves`` below it (a childless node is its
    own), ``saved_tokens`` (characters that members repeat, over the whole subtree) and
    ``ends_sha256``, a checksum of the members that end at the node. All turns of one
    conversation pass through one task, with 20 bytes for each.
    """
    spark = turns.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    path = shared_folder(spark, "turn-sequences")
    turn_sequences(turns, conversations).write.parquet(path)
    sequences = spark.read.parquet(path)
    size = sequences.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    ranges = 1 + size // TURNS_PER_RANGE
    ordered = sequences.repartitionByRange(ranges, "keys", "conv_id").sortWithinPartitions("keys", "conv_id").checkpoint()
    path = shared_folder(spark, "trie-parts")
    ordered.mapInArrow(functools.partial(_nodes, borders=_borders(ordered)), PARTS).write.parquet(path)
    parts = spark.read.parquet(path)

    # At most one node for each depth and border is open.
    lists = parts.where("open IS NOT NULL AND ends IS NOT NULL").select("open", "depth", "part", "ends")
    digests = lists.repartition("open").sortWithinPartitions("open", "depth", "part").drop("part")
    digests = digests.mapInArrow(_joined_digests, "open binary, depth long, ends_sha256 string")
    merged = (
        parts.where("open IS NOT NULL")
        .groupBy("open", "depth")
        .agg(F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in SUMS], F.first("open_parent").alias("open_parent"))
        .join(digests, ["open", "depth"], "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    )
    columns = ["depth", "conv_id", "parent_conv_id", *SUMS, "ends_sha256", "open_parent"]
    parents = merged.select(F.col("open").alias("open_parent"), F.col("conv_id").alias("merged_parent"))
    nodes = parts.where("open IS NULL").select(columns).union(merged.select(columns)).join(parents, "open_parent", "left")
    return nodes.select(
        "conv_id", "depth", F.coalesce("merged_parent", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
