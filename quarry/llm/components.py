"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for each end of ``links`` (``a``, ``b``, both longs).

    The component is its smallest node. In turns, every node hands its smallest neighbour to
    its larger neighbours, then to its smaller ones; after a number of turns that grows with
    the logarithm of the graph only links to the smallest node are left. Each turn is written
    to the checkpoint folder. A link of a node to itself counts for nothing.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct().checkpoint()
    seen = None
    while True:
        state = tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if state == seen:
            break
        seen = state
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        stars = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        smallest = stars.groupBy("u").agg(F.min("v").alias("low"))
        stars = stars.join(smallest, "u").select(F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("low").alias("v"))
        stars = stars.where("u <> v").distinct().checkpoint()
    found = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return found.union(found.select("component", "component").distinct())
