"""Greedy batches of rows in a fixed order, found without walking the whole table in one task.

Where a batch ends depends only on where it begins and on the sizes that follow, at most as
many as the budget. So the order is cut into long chunks, each with the rows that a batch
begun in it can still reach. A first pass gives, for every place where a batch may enter a
chunk, the place where it leaves; these few places are linked over all chunks, and a second
pass lays out the batches of each chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.packing import reachable_from_first
from quarry.session import ship_package

MIN_CHUNK = 1 << 17


def batch_lengths(sizes: np.ndarray, max_tokens: int, max_rows: int) -> np.ndarray:
    """For each row, how many rows a batch that begins there takes: at least one, and more while
    their number times the longest stays within ``max_tokens``.

    The largest size of 1, 2, 4, … rows is known for every row; from the longest stretch down,
    each is added where it still fits.
    """
    n = len(sizes)
    levels = [np.append(sizes, 0)]
    while 1 << len(levels) <= min(n, max_rows):
        last, half = levels[-1], 1 << len(levels) - 1
        levels.append(np.maximum(last, np.append(last[half:], np.zeros(half, last.dtype))))
    rows, longest = np.zeros(n, np.int64), np.zeros(n, sizes.dtype)
    for k in range(len(levels) - 1, -1, -1):
        more = rows + (1 << k)
        grown = np.maximum(longest, levels[k][np.minimum(np.arange(n) + rows, n)])
        fits = (np.arange(n) + more <= n) & (more <= max_rows) & (more * grown <= max_tokens)
        rows, longest = np.where(fits, more, rows), np.where(fits, grown, longest)
    return np.maximum(rows, 1)


def _successors(chunk: pa.Table, max_tokens: int, max_rows: int, multiple: int, n: int) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The chunk in order, its rows' places, and where the batch after each row's begins."""
    chunk = chunk.sort_by("place")
    place = chunk.column("place").to_numpy()
    taken = batch_lengths(chunk.column("size").to_numpy(), max_tokens, max_rows)
    # A batch that another row closes is cut to the multiple; the last batch of all is not.
    cut = (taken >= multiple) & (place + taken < n)
    return chunk, place, place + np.where(cut, taken // multiple * multiple, taken)


def _exits(number: int, chunk: pa.Table, rows: int, reach: int, **limits) -> pa.Table:
    """For each place where a batch may enter the chunk, the one where its successors leave it."""
    _, place, after = _successors(chunk, **limits)
    end = min((number + 1) * rows, int(place[-1]) + 1)
    leaves = after.tolist()
    first = int(place[0])
    for k in range(end - first - 1, -1, -1):
        if leaves[k] < end:
            leaves[k] = leaves[leaves[k] - first]
    few = min(reach, end - first)
    return pa.table({"i": pa.array(place[:few]), "j": pa.array(leaves[:few], pa.int64())})


def _layout(number: int, chunk: pa.Table, rows: int, columns: list[str], **limits) -> pa.Table:
    """The rows of all batches that begin in the chunk, with the batch's number in it."""
    chunk, place, after = _successors(chunk, **limits)
    end = (number + 1) * rows
    entries = np.flatnonzero(chunk.column("entry").to_numpy(zero_copy_only=False))
    begins, k, first = [], int(entries[0]) if len(entries) else len(place), int(place[0])
    while k < len(place) and place[k] < end:
        begins.append(k)
        k = int(after[k]) - first
    if not begins:
        return chunk.select(columns).slice(0, 0).append_column("chunk", pa.array([], pa.int64())).append_column("batch", pa.array([], pa.int64()))
    taken = chunk.slice(begins[0], k - begins[0]).select(columns)
    batch = np.searchsorted(begins, np.arange(begins[0], begins[0] + taken.num_rows), "right")
    return taken.append_column("chunk", pa.array(np.full(taken.num_rows, number))).append_column("batch", pa.array(batch))


def length_batches(rows: DataFrame, max_tokens: int = 4096, max_rows: int | None = None, multiple: int = 1, chunk_rows: int | None = None) -> DataFrame:
    """Add ``batch_no`` to ``rows``, which have ``place`` (0, 1, 2, … without gaps) and ``size``
    (a long of at least 1).

    A batch closes before the row with which its number of rows times the longest size would
    exceed ``max_tokens``, or when it has ``max_rows``. If it then has at least ``multiple`` rows
    it is cut to a multiple, and the rest begins the next batch. A row may exceed the budget
    only alone.
    """
    if min(max_tokens, max_rows or 1, multiple) < 1:
        raise ValueError("max_tokens, max_rows and multiple have to be at least 1")
    ship_package(rows.sparkSession)
    n = rows.count()
    reach = min(max_tokens, max_rows or max_tokens)
    size = chunk_rows or max(MIN_CHUNK, 16 * reach)
    if size < reach:
        raise ValueError(f"a chunk has to hold the {reach} rows that a batch can have")
    limits = {"max_tokens": max_tokens, "max_rows": reach, "multiple": multiple, "n": n}
    own = F.floor(F.col("place") / size)
    # The first rows of a chunk are also the ones that a batch of the chunk before can reach.
    also = F.when((F.col("place") % size < reach) & (own > 0), F.array(own, own - 1)).otherwise(F.array(own))
    columns = rows.columns
    chunks = rows.withColumn("chunk", F.explode(also))

    def exits_of(key: tuple[pa.Scalar, ...], chunk: pa.Table) -> pa.Table:
        return _exits(key[0].as_py(), chunk, size, reach, **limits)

    def layout_of(key: tuple[pa.Scalar, ...], chunk: pa.Table) -> pa.Table:
        return _layout(key[0].as_py(), chunk, size, columns, **limits)

    entries = rows.sparkSession.createDataFrame([(0,)], "i bigint")
    if n > size:
        exits = chunks.select("chunk", "place", "size").groupBy("chunk").applyInArrow(exits_of, "i bigint, j bigint")
        entries = reachable_from_first(exits.checkpoint(), n, -(-n // size))
    entries = entries.select(F.floor(F.col("i") / size).alias("chunk"), F.col("i").alias("place"), F.lit(True).alias("entry"))
    marked = chunks.join(entries, ["chunk", "place"], "left").withColumn("entry", F.coalesce("entry", F.lit(False)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields) + ", chunk bigint, batch bigint"
    laid_out = marked.groupBy("chunk").applyInArrow(layout_of, schema)
    # One row for each chunk.
    before = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = laid_out.groupBy("chunk").agg(F.max("batch").alias("n")).select("chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    return laid_out.join(offsets, "chunk").select(*columns, (F.col("earlier") + F.col("batch")).alias("batch_no"))
