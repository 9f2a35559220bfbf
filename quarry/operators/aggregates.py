"""Grouped statistics: summaries, medians, box-plot numbers, histograms, shares and densities."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def summary_stats(df: DataFrame, col: str) -> DataFrame:
    """Global count, sum, min, max, exact median and sample standard deviation of non-NULL values."""
    c = F.col(col)
    return df.agg(
        F.count(c).alias("count"),
        F.sum(c).alias("sum"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
        F.percentile(c, F.lit(0.5)).alias("median"),
        F.stddev_samp(c).alias("stddev"),
    )


def box_stats(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Box-plot numbers per group: n, quartiles, whiskers at the furthest values within
    1.5 IQR of the quartiles, and the count of values outside them.

    Quartiles come from one exact aggregate; the per-group bounds (one row per group) are
    joined back for a second aggregate, so no group is gathered into one place.
    """
    v = F.col(col)
    present = df.where(v.isNotNull())
    quart = present.groupBy(*by).agg(
        F.count(v).alias("n"),
        F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
    ).select(
        *by,
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
    bounds = quart.select(
        *by,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    tails = present.join(bounds, list(by)).groupBy(*by).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers"),
    )
    return quart.join(tails, list(by))


def equal_width_histogram(df: DataFrame, col: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width bins between the global minimum and maximum of ``col``.

    Bin k covers ``[lower, upper)``; the last bin also holds the maximum. Every group with at
    least one value gets all bins, empty ones with count 0. With min = max every value is in
    bin 1.
    """
    v = F.col(col)
    present = df.where(v.isNotNull()).select(*by, v.alias("_v"))
    # The bounds are two numbers; they are fetched once and used as literals.
    lo, hi = present.agg(F.min("_v"), F.max("_v")).first()
    if lo is None:
        return present.select(*by, F.lit(None).cast("int").alias("bin_no"), F.lit(None).cast("double").alias("lower"),
                              F.lit(None).cast("double").alias("upper"), F.lit(None).cast("bigint").alias("count")).limit(0)
    width = (hi - lo) / float(bins)
    k = F.lit(1) if width == 0 else F.least(F.floor((F.col("_v") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = present.groupBy(*by, k.alias("bin_no")).agg(F.count(F.lit(1)).alias("count"))
    groups = present.select(*by).distinct() if by else present.limit(1).select()
    grid = groups.select(*by, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin_no"))
    return grid.join(counts, [*by, "bin_no"], "left").select(
        *by,
        F.col("bin_no").cast("int").alias("bin_no"),
        (F.lit(lo) + (F.col("bin_no") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin_no") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def gaussian_density(x: Column, mean: Column, sigma: Column) -> Column:
    """Normal density of ``x``; NULL when x or sigma is NULL or sigma is 0."""
    ok = x.isNotNull() & sigma.isNotNull() & (sigma != 0)
    z = F.exp(-F.pow(x - mean, 2) / (2 * F.pow(sigma, 2))) / (sigma * F.lit(math.sqrt(2 * math.pi)))
    return F.when(ok, z)


def group_share(df: DataFrame, key: str, col: str) -> DataFrame:
    """Each group's mean of ``col`` as a percentage of the sum of all group means."""
    means = df.groupBy(key).agg(F.avg(col).alias("mean"))
    # One row per group: the total over all groups is a window over that small table.
    total = F.sum("mean").over(Window.partitionBy())
    return means.select(key, "mean", F.try_divide(F.col("mean") * 100.0, total).alias("share_pct"))


def weighted_mean(df: DataFrame, keys: Sequence[str], value: str, weight: str) -> DataFrame:
    """Sum(value * weight) / sum(weight) per group over rows with both present."""
    both = F.col(value).isNotNull() & F.col(weight).isNotNull()
    return df.groupBy(*keys).agg(
        F.count_if(both).alias("rows"),
        F.try_divide(F.sum(F.when(both, F.col(value) * F.col(weight))), F.sum(F.when(both, F.col(weight)))).alias(
            "weighted_mean"
        ),
    )


def floored_mean(col: Column) -> Column:
    """Mean rounded toward minus infinity, as integer division of the sum by the count."""
    return F.floor(F.sum(col) / F.count(col)).cast("bigint")
