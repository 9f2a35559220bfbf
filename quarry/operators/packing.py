"""Running totals and greedy packing over a global order, without gathering the rows.

Greedy packing ("add items while the block stays within a budget") looks sequential, but
the block that starts at item ``i`` depends only on ``i``: it ends before the first item
whose running total passes ``start_total(i) + budget``. So every item's successor is found
at once by merging the running totals with the budgets in one sort. The chain of block starts
from item 0 is then followed in chunks of items: a first pass gives where a chain leaves each
chunk, the few places where chains cross into a chunk are linked by pointer doubling, and a
second pass walks each chunk from its entry.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.rowindex import global_row_index
from quarry.session import ensure_checkpoint_dir, ship_package


def running_total(df: DataFrame, index_col: str, value_col: str, out: str, block: int = 1 << 16) -> DataFrame:
    """Add ``out``: the sum of ``value_col`` over all rows with a smaller ``index_col`` (an
    exclusive prefix sum). ``index_col`` must be a gap-free 0-based integer index."""
    d = df.withColumn("_blk", F.floor(F.col(index_col) / F.lit(block)))
    inside = Window.partitionBy("_blk").orderBy(index_col).rowsBetween(Window.unboundedPreceding, -1)
    local = d.withColumn("_in", F.coalesce(F.sum(value_col).over(inside), F.lit(0)))
    sums = d.groupBy("_blk").agg(F.sum(value_col).alias("_s"))
    # One row per block of 65,536 items: a small table, so a window over all of it is cheap.
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_blk", F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_off"))
    return local.join(F.broadcast(offsets), "_blk").withColumn(out, (F.col("_off") + F.col("_in")).cast("bigint")).drop(
        "_blk", "_in", "_off"
    )


def greedy_block_starts(items: DataFrame, budget: int) -> DataFrame:
    """Greedy packing of items in index order into blocks of total ``size`` at most
    ``budget`` (an item larger than the budget forms its own block).

    ``items`` has ``i`` (gap-free 0-based index), ``size`` (positive) and ``start`` (running
    total before the item). Returns one row per block: ``i`` of its first item and ``nxt``,
    the index after its last item.
    """
    spark = items.sparkSession
    ensure_checkpoint_dir(spark)
    # Running totals P_j for j = 0..n (P_n is the grand total) and budgets Q_i = P_i + budget.
    n, total = items.agg(F.count(F.lit(1)), F.sum("size")).first()
    if not n:
        return spark.createDataFrame([], "i bigint, nxt bigint")
    ends = items.select(F.col("start").alias("v"), F.lit(0).alias("kind"), F.col("i").alias("k")).unionByName(
        spark.createDataFrame([(int(total), 0, int(n))], "v bigint, kind int, k bigint")
    )
    asks = items.select((F.col("start") + F.lit(budget)).alias("v"), F.lit(1).alias("kind"), F.col("i").alias("k"))
    merged = global_row_index(ends.unionByName(asks), ["v", "kind", "k"], out="pos")
    # For budget i, the totals at or below Q_i are the merged rows before it minus the i
    # budgets before it; the block then ends at the last such total.
    nxt = merged.where(F.col("kind") == 1).select(
        F.col("k").alias("i"), F.greatest(F.col("pos") - F.col("k") - 1, F.col("k") + 1).alias("nxt")
    )
    nxt = nxt.checkpoint()
    return chain_from_first(nxt, n)


def _exits(chunk: pa.Table) -> pa.Table:
    """For each item of the chunk, the first item outside it that its chain comes to."""
    chunk = chunk.sort_by("i")
    leaves = chunk.column("nxt").to_pylist()
    first, end = chunk.column("i")[0].as_py(), len(leaves)
    for k in range(end - 1, -1, -1):
        if leaves[k] - first < end:
            leaves[k] = leaves[leaves[k] - first]
    return pa.table({"i": chunk.column("i"), "j": pa.array(leaves, pa.int64())})


def _walk(chunk: pa.Table) -> pa.Table:
    """The items of the chunk that the chain from its entry comes to."""
    chunk = chunk.sort_by("i")
    after = chunk.column("nxt").to_pylist()
    first, k, found = chunk.column("i")[0].as_py(), chunk.column("entry")[0].as_py(), []
    while k - first < len(after):
        found.append(k - first)
        k = after[k - first]
    return chunk.select(["i", "nxt"]).take(pa.array(found, pa.int64()))


def chain_from_first(items: DataFrame, n: int, chunk_rows: int = 1 << 16) -> DataFrame:
    """The rows of ``items`` (``i`` from 0 to ``n - 1``, and a greater ``nxt``) that following
    ``nxt`` from 0 comes to."""
    ship_package(items.sparkSession)
    chunks = items.select(F.floor(F.col("i") / chunk_rows).alias("chunk"), "i", "nxt")
    entries = items.sparkSession.createDataFrame([(0,)], "i bigint")
    if n > chunk_rows:
        exits = chunks.groupBy("chunk").applyInArrow(lambda rows: _exits(rows), "i bigint, j bigint").checkpoint()
        # Chains that enter a chunk soon meet, so few places are left to link.
        crossings = exits.select(F.col("j").alias("i")).distinct().unionByName(entries)
        entries = reachable_from_first(exits.join(crossings, "i", "left_semi").checkpoint(), n, -(-n // chunk_rows))
    # A chain enters a chunk once, so there is one row for each chunk at most.
    entries = entries.select(F.floor(F.col("i") / chunk_rows).alias("chunk"), F.col("i").alias("entry"))
    return chunks.join(F.broadcast(entries), "chunk").groupBy("chunk").applyInArrow(lambda rows: _walk(rows), "i bigint, nxt bigint")


def reachable_from_first(jump: DataFrame, n: int, longest: int) -> DataFrame:
    """Every ``i`` below ``n`` that following ``jump`` (``i`` to ``j``) from 0 comes to, 0
    included, in at most ``longest`` steps.

    Each turn doubles the length of the jumps, so a chain takes as many turns as its length
    has binary digits.
    """
    spark = jump.sparkSession
    ensure_checkpoint_dir(spark)
    reached = spark.createDataFrame([(0,)], "i bigint")
    step = 1
    while step <= longest:
        hop = reached.join(jump, "i").select(F.col("j").alias("i"))
        reached = reached.unionByName(hop).where(F.col("i") < n).distinct().checkpoint()
        if step * 2 <= longest:
            twice = jump.alias("a").join(jump.alias("b"), F.col("a.j") == F.col("b.i"), "left").select(
                F.col("a.i").alias("i"), F.coalesce(F.col("b.j"), F.lit(n)).alias("j")
            )
            jump = twice.checkpoint()
        step *= 2
    return reached
