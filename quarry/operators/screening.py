"""Column screening and correlation for wide measurement tables.

A wide table holds one row per tested device and one numeric column per test. Profiles of
all columns are taken in a single aggregate (never a job per column), and correlations
come out in long form ``(col_a, col_b, corr)``.
"""

from __future__ import annotations

import math
from functools import reduce
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def nan_to_null(c: str | Column) -> Column:
    """A double column with NaN turned into NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def ordered_candidates(df: DataFrame, test_order: DataFrame, name_col: str = "test_name", seq_col: str = "seq") -> list[tuple[str, int]]:
    """Names from an ordering table that are columns of ``df``, in sequence order.

    The ordering table is a short list of column names, so it is read on the driver.
    """
    present = set(df.columns)
    rows = test_order.select(name_col, seq_col).orderBy(seq_col).collect()
    return [(r[0], int(r[1])) for r in rows if r[0] in present]


def cast_candidates(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Keep ``keep`` columns, then the candidate columns as doubles with NaN as NULL."""
    return df.select(*keep, *[nan_to_null(F.col(c).try_cast("double")).alias(c) for c in cols])


def drop_empty_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows in which every one of ``cols`` is NULL."""
    any_present = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in cols])
    return df.where(any_present)


def profile_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: rows, non-NULL count, minimum and maximum, from one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"_n{i}"), F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
    wide = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.col(f"_n{i}").alias("non_null"),
                    F.col(f"_lo{i}").alias("min"),
                    F.col(f"_hi{i}").alias("max"),
                )
                for i, c in enumerate(cols)
            ]
        )
    )
    return wide.select(F.col("_rows").alias("rows"), stacked.alias("p")).select("rows", "p.*")


def distinct_values(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    """How many different values each of the double columns ``cols`` has, NULL not counted.

    Values are counted in long form, where a row is a column's number and one value. Counting
    all columns side by side would group by rows as wide as the table.
    """
    if not cols:
        return {}
    values = df.select(F.posexplode(F.array(*cols)).alias("column", "value")).where("value IS NOT NULL")
    # One row per column comes back.
    found = {r["column"]: r["count"] for r in values.distinct().groupBy("column").count().collect()}
    return {c: found.get(i, 0) for i, c in enumerate(cols)}


def screen_reason(profile: DataFrame) -> DataFrame:
    """Classify profiled columns: 'empty' with no value, 'constant' with one distinct value
    counting NULL as a value (so ``{5, NULL}`` is kept), else NULL (kept)."""
    empty = F.col("non_null") == 0
    constant = (F.col("min") == F.col("max")) & (F.col("non_null") == F.col("rows"))
    reason = F.when(empty, "empty").when(constant, "constant")
    return profile.withColumn("reason", reason).withColumn("kept", F.col("reason").isNull())


def spearman_long(spark: SparkSession, df: DataFrame, cols: Sequence[str], fill: float = 0.0) -> DataFrame:
    """All-pairs Spearman correlation, long form, NULLs filled first; ties take mean ranks.

    MLlib ranks every column with a distributed sort and correlates the ranks; only the
    k-by-k matrix (k = number of columns) comes back. NaN (a constant column) becomes NULL.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    filled = df.select(*[F.coalesce(F.col(c), F.lit(fill)).alias(c) for c in cols])
    vec = VectorAssembler(inputCols=list(cols), outputCol="_v").transform(filled).select("_v")
    matrix = Correlation.corr(vec, "_v", method="spearman").head()[0].toArray()
    ends = filled.agg(*[F.min(c).alias(f"min_{c}") for c in cols], *[F.max(c).alias(f"max_{c}") for c in cols]).first()
    constant = {c for c in cols if ends[f"min_{c}"] == ends[f"max_{c}"]}
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            # The diagonal is 1 even for a constant column, whose other entries are all NaN.
            v = float(matrix[i][j])
            rows.append((a, b, None if math.isnan(v) or a in constant or b in constant else v))
    return spark.createDataFrame(rows, "col_a string, col_b string, corr double")


def correlated_pairs(matrix: DataFrame, order: DataFrame, threshold: float = 1.0, signed: bool = True) -> DataFrame:
    """All pairs of an earlier column ``col_a`` and a later one ``col_b`` (by ``seq``) that
    correlate at least ``threshold - 1e-12``."""
    corr = F.col("corr") if signed else F.abs("corr")
    a = order.select(F.col("test_name").alias("col_a"), F.col("seq").alias("seq_a"))
    b = order.select(F.col("test_name").alias("col_b"), F.col("seq").alias("seq_b"))
    return (
        matrix.join(F.broadcast(a), "col_a")
        .join(F.broadcast(b), "col_b")
        .where((F.col("seq_a") < F.col("seq_b")) & (corr >= F.lit(threshold - 1e-12)))
    )


def prune_correlated(matrix: DataFrame, order: DataFrame, threshold: float = 1.0, signed: bool = True) -> DataFrame:
    """For each column: dropped when an earlier column correlates with it as in
    :func:`correlated_pairs`; ``because_of`` names the earliest such column."""
    pairs = correlated_pairs(matrix, order, threshold, signed)
    hits = pairs.groupBy("col_b").agg(F.min_by("col_a", "seq_a").alias("because_of"))
    return (
        order.join(hits.withColumnRenamed("col_b", "test_name"), "test_name", "left")
        .select("test_name", "seq", F.col("because_of").isNotNull().alias("dropped"), "because_of")
    )


def top_correlations(matrix: DataFrame, order: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest absolute correlations between distinct columns, each pair once."""
    a = order.select(F.col("test_name").alias("col_a"), F.col("seq").alias("seq_a"))
    b = order.select(F.col("test_name").alias("col_b"), F.col("seq").alias("seq_b"))
    pairs = (
        matrix.join(F.broadcast(a), "col_a")
        .join(F.broadcast(b), "col_b")
        .where((F.col("seq_a") < F.col("seq_b")) & F.col("corr").isNotNull())
    )
    ranked = pairs.orderBy(F.abs("corr").desc(), "seq_a", "seq_b").limit(n)
    w = Window.orderBy(F.abs("corr").desc(), "seq_a", "seq_b")
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "col_a", "col_b", "corr")


def group_correlation(df: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """Pearson correlation of ``x`` and ``y`` per ``key`` over rows where both are present.

    Every key appears, with ``n`` = 0 when no row has both; ``corr`` is NULL for ``n < 2`` or a
    zero deviation.
    """
    xv, yv = nan_to_null(x), nan_to_null(y)
    both = xv.isNotNull() & yv.isNotNull()
    bx, by = F.when(both, xv), F.when(both, yv)
    agg = df.groupBy(key).agg(
        F.count_if(both).alias("n"),
        F.covar_samp(bx, by).alias("_cov"),
        F.stddev_samp(bx).alias("_sx"),
        F.stddev_samp(by).alias("_sy"),
    )
    corr = F.when((F.col("n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0), F.col("_cov") / (F.col("_sx") * F.col("_sy")))
    return agg.select(key, "n", corr.alias("corr"))


def pair_regression(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Least-squares ``y = intercept + slope * x`` and r squared for each listed column pair.

    All pairs are fitted in one aggregate. ``slope``/``intercept``/``r2`` are NULL when x has
    no variance or n < 2; ``r2`` is NULL when y has no variance.
    """
    aggs = []
    for i, (x, y) in enumerate(pairs):
        xv, yv = nan_to_null(x), nan_to_null(y)
        both = xv.isNotNull() & yv.isNotNull()
        bx, by = F.when(both, xv), F.when(both, yv)
        aggs += [
            F.count_if(both).alias(f"n{i}"),
            F.covar_pop(bx, by).alias(f"c{i}"),
            F.var_pop(bx).alias(f"vx{i}"),
            F.var_pop(by).alias(f"vy{i}"),
            F.avg(bx).alias(f"mx{i}"),
            F.avg(by).alias(f"my{i}"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for i, (x, y) in enumerate(pairs):
        n, c, vx, vy, mx, my = (F.col(f"{p}{i}") for p in ("n", "c", "vx", "vy", "mx", "my"))
        ok = (n >= 2) & (vx > 0)
        slope = F.when(ok, c / vx)
        rows.append(
            F.struct(
                F.lit(x).alias("x_test"),
                F.lit(y).alias("y_test"),
                n.alias("n"),
                slope.alias("slope"),
                F.when(ok, my - slope * mx).alias("intercept"),
                F.when(ok & (vy > 0), (c * c) / (vx * vy)).alias("r2"),
            )
        )
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
