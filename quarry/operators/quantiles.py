"""Exact, linearly interpolated quantiles.

Spark's ``percentile`` aggregate is exact and interpolates with ``h = (n - 1) q``; it combines
partial value counts map-side, so its buffer grows with the number of *distinct* values of a
group, not with its row count. ``percentile_approx`` is never used: the tail probabilities
here reach 1e-7, far below its error bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The sixteen tail probabilities of the peak reports: 1e-2, then 4.63, 2.15 and 1 times
# each power of ten from 1e-3 down to 1e-7.
TAIL_PROBABILITIES = (
    0.01,
    4.63e-3, 2.15e-3, 1e-3,
    4.63e-4, 2.15e-4, 1e-4,
    4.63e-5, 2.15e-5, 1e-5,
    4.63e-6, 2.15e-6, 1e-6,
    4.63e-7, 2.15e-7, 1e-7,
)


def quantile_levels(probs: Sequence[float], tail: str) -> list[float]:
    """Quantile levels for tail probabilities: ``p`` for the lower tail, ``1 - p`` for the upper."""
    if tail == "lower":
        return [float(p) for p in probs]
    if tail == "upper":
        return [1.0 - float(p) for p in probs]
    raise ValueError(f"tail must be 'lower' or 'upper', not {tail!r}")


def tail_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float] = TAIL_PROBABILITIES,
    tail: str = "upper",
    group_cols: Sequence[str] = (),
    frequency: Column | None = None,
) -> DataFrame:
    """One row per group and probability: the exact quantile of each column at that tail.

    ``frequency`` optionally weighs each row (an integer count), as for symmetric pairs that
    stand for two ordered members.
    """
    levels = quantile_levels(probs, tail)
    freq = frequency if frequency is not None else F.lit(1)
    aggs = [F.percentile(F.col(c), F.array(*[F.lit(q) for q in levels]), freq).alias(c) for c in cols]
    per_group = df.groupBy(*group_cols).agg(*aggs)
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    exploded = per_group.select(
        *group_cols,
        F.posexplode(probs_arr).alias("_i", "prob"),
        *[F.col(c) for c in cols],
    )
    return exploded.select(
        *group_cols,
        F.col("prob"),
        *[F.element_at(F.col(c), F.col("_i") + 1).alias(c) for c in cols],
    )


def exact_median(col: str | Column) -> Column:
    """Exact median: the middle value, or the mean of the two middle values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile(c, F.lit(0.5))
