"""Row numbering that stays distributed when one group holds a large share of the rows.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sends every row of a group to
one task, and an unpartitioned window sends the whole table to one task. The helpers here
split the work into bounded blocks, total each block, and add the block offsets back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

_LOCAL_BITS = 33


def spread_blocks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deal the blocks (``_blk``) of each group to all shuffle partitions.

    Adaptive execution merges partitions by their compressed size. Numbers and repeated names
    take many times that in memory, so the count of partitions is given here.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys, "_blk")


def number_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    out: str = "pos",
    block: int = 1 << 16,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its group, in ``order_col`` order.

    ``order_col`` must be an integer column that is unique within a group (a line or
    offset number). Rows are cut into blocks of ``block`` consecutive order values, so a
    group with billions of rows is numbered by many tasks: each block is numbered locally
    and shifted by the number of rows in the earlier blocks of its group.
    """
    keys = list(group_cols)
    d = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block)))
    # Rows are sorted once, for the window; that order serves the join with one row per block too.
    numbered = spread_blocks(d, keys).withColumn("_rn", F.row_number().over(Window.partitionBy(*keys, "_blk").orderBy(order_col)))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = d.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(*keys, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        numbered.join(offsets, [*keys, "_blk"])
        .withColumn(out, (F.col("_off") + F.col("_rn") - 1).cast("int"))
        .drop("_blk", "_rn", "_off")
    )


def global_row_index(
    df: DataFrame,
    order: Sequence[Column | str],
    out: str = "row_index",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row in the total order ``order``.

    ``order`` must be a total order (append a unique key as the last tie-breaker) so the
    numbering is repeatable. The rows are range-partitioned and sorted, each partition is
    counted, and the partition offsets (one row per partition, so their size is bounded by
    the partition count) are broadcast back. No task ever holds more than one range. The
    numbered rows are checkpointed once, so both uses see the same layout.
    """
    n_parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sorted_df = df.repartitionByRange(n_parts, *cols).sortWithinPartitions(*cols)
    mid = F.monotonically_increasing_id()
    tagged = sorted_df.withColumn("_mid", mid).select(
        "*",
        F.shiftright(F.col("_mid"), _LOCAL_BITS).alias("_pid"),
        F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_loc"),
    )
    # Range bounds come from a sample and the ids from the task layout, so the tagged rows
    # are materialised once in the shared checkpoint folder: the counts and the rows they
    # offset must come from the same evaluation (and a lost executor cannot re-sample them).
    ensure_checkpoint_dir(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(out, F.col("_off") + F.col("_loc"))
        .drop("_mid", "_pid", "_loc", "_off")
    )


def carry_forward(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    out: str,
    block: int = 1 << 16,
) -> DataFrame:
    """Add ``out``: the last non-NULL ``value_col`` at or before each row of its group, in
    ``order_col`` order (a forward fill).

    Like :func:`number_within_groups`, rows are cut into blocks of ``block`` consecutive order
    values. Each block fills locally; the value a block inherits is the last value of the
    nearest earlier block that has one, found on the small table of one row per block.
    """
    keys = list(group_cols)
    d = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block)))
    local = Window.partitionBy(*keys, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    filled = spread_blocks(d, keys).withColumn("_loc", F.last(value_col, ignorenulls=True).over(local))
    ends = d.groupBy(*keys, "_blk").agg(
        F.max_by(F.col(value_col), F.when(F.col(value_col).isNotNull(), F.col(order_col))).alias("_end")
    )
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, "_blk", F.last("_end", ignorenulls=True).over(earlier).alias("_in"))
    return (
        filled.join(carried, [*keys, "_blk"])
        .withColumn(out, F.coalesce(F.col("_loc"), F.col("_in")))
        .drop("_blk", "_loc", "_in")
    )
