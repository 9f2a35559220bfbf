"""Daily price-bar jobs: lag and lead, ticker-wide statistics, rankings, running totals,
volume-weighted prices, top-volume days, a date-by-ticker pivot and a CSV round trip.

Bars arrive as loaded from delimited files: dates in two formats, volume as text, exact
duplicate rows. :func:`clean_bars` types them once; every job starts from it.

Windows are partitioned by ticker. A ticker holds at most one bar per trading day (after
exact duplicates are removed), so a window partition is bounded by the length of the
calendar, not by the size of the table: more data means more tickers, which spread over
more tasks.
"""

from __future__ import annotations

import zlib

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import digits_to_long, flexible_date
from quarry.session import shared_root
from quarry.sources.tables import read_table

BAR_COLUMNS = ("trade_date", "ticker", "open", "high", "low", "close", "volume")


def distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """``price_bars`` with exact duplicate rows counted once."""
    return read_table(spark, data_dir, "price_bars").select(*BAR_COLUMNS).distinct()


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bars with ``trade_date`` as a date (rows with other formats dropped) and
    ``volume_n`` as a bigint (NULL unless the trimmed text is all digits)."""
    bars = distinct_bars(spark, data_dir)
    typed = bars.select(
        "ticker",
        flexible_date("trade_date").alias("trade_date"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        digits_to_long("volume").alias("volume_n"),
    )
    return typed.where(F.col("trade_date").isNotNull())


def lag_lead_job(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = clean_bars(spark, data_dir)
    w = Window.partitionBy("ticker").orderBy(
        F.col("trade_date").asc_nulls_first(), F.col("close").asc_nulls_first(), F.col("open").asc_nulls_first()
    )
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return bars.select(
        "ticker",
        "trade_date",
        "close",
        F.lag("close", 1).over(w).alias("prev_close"),
        F.lag("close", 2).over(w).alias("prev2_close"),
        F.lead("close", 1).over(w).alias("next_close"),
        F.first("close").over(whole).alias("first_close"),
        F.last("close").over(whole).alias("last_close"),
    )


def partition_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = clean_bars(spark, data_dir)
    t = Window.partitionBy("ticker")
    total = F.sum("volume_n").over(t)
    return bars.select(
        "ticker",
        "trade_date",
        F.col("volume_n").alias("volume"),
        F.count(F.lit(1)).over(t).alias("rows_in_ticker"),
        total.cast("bigint").alias("volume_total"),
        F.when(total != 0, F.col("volume_n") * 100.0 / total).alias("volume_pct"),
        F.min("close").over(t).alias("min_close"),
        F.max("close").over(t).alias("max_close"),
        F.avg("close").over(t).alias("avg_close"),
    )


def rankings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = clean_bars(spark, data_dir)
    by_close = Window.partitionBy("ticker").orderBy(F.col("close").desc_nulls_last())
    by_close_then_day = Window.partitionBy("ticker").orderBy(
        F.col("close").desc_nulls_last(), F.col("trade_date").asc(), F.col("open").asc()
    )
    return bars.select(
        "ticker",
        "trade_date",
        "close",
        F.rank().over(by_close).cast("int").alias("rnk"),
        F.dense_rank().over(by_close).cast("int").alias("dense_rnk"),
        F.row_number().over(by_close_then_day).cast("int").alias("row_num"),
        F.cume_dist().over(by_close).alias("cume_dist"),
        F.percent_rank().over(by_close).alias("pct_rank"),
        F.ntile(5).over(by_close_then_day).cast("int").alias("ntile_5"),
    )


def running_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running volume by numeric volume; the default RANGE frame makes equal volumes share."""
    bars = clean_bars(spark, data_dir)
    w = Window.partitionBy("ticker").orderBy(F.col("volume_n").asc_nulls_first())
    running = F.sum("volume_n").over(w)
    return bars.select(
        "ticker",
        "trade_date",
        F.col("volume_n").alias("volume"),
        F.when(F.col("volume_n").isNotNull(), running).cast("bigint").alias("running_volume"),
    )


def vwap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted close per ticker; dates are not parsed, so every distinct row counts."""
    bars = distinct_bars(spark, data_dir).withColumn("volume_n", digits_to_long("volume"))
    both = F.col("close").isNotNull() & F.col("volume_n").isNotNull()
    vol = F.sum(F.when(both, F.col("volume_n")))
    return bars.groupBy("ticker").agg(
        F.count_if(both).alias("days"),
        F.when(vol != 0, F.sum(F.when(both, F.col("close") * F.col("volume_n"))) / vol).alias("vwap"),
    )


def top_volume_days_job(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` highest-volume days per ticker: a per-group top-k, which Spark plans as a
    partial ``WindowGroupLimit`` before the shuffle, so each task forwards only k rows per
    ticker."""
    bars = clean_bars(spark, data_dir).where(F.col("volume_n").isNotNull())
    w = Window.partitionBy("ticker").orderBy(
        F.col("volume_n").desc(), F.col("trade_date").asc(), F.col("close").asc_nulls_first()
    )
    ranked = bars.select("ticker", "trade_date", "volume_n", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "ticker", F.col("rank").cast("int").alias("rank"), "trade_date", F.col("volume_n").alias("volume")
    )


DEFAULT_PIVOT_TICKERS = ("AAAA", "AAAB", "AAAC")


class ConflictingValues(ValueError):
    """Two rows claim different values for one cell of a pivot."""


def close_pivot_job(spark: SparkSession, data_dir: str, tickers: Sequence[str] = DEFAULT_PIVOT_TICKERS) -> DataFrame:
    """Date-by-ticker closes; raises :class:`ConflictingValues` when a cell is ambiguous."""
    bars = clean_bars(spark, data_dir).where(F.col("ticker").isin(list(tickers)))
    cells = bars.groupBy("trade_date", "ticker").agg(
        F.count_distinct("close").alias("_closes"), F.max("close").alias("close")
    )
    cells = cells.cache()
    clash = cells.where(F.col("_closes") > 1).select("trade_date", "ticker").limit(1).collect()
    if clash:
        cells.unpersist()
        r = clash[0]
        raise ConflictingValues(f"ticker {r['ticker']} has different closes on {r['trade_date']}")
    wide = cells.groupBy("trade_date").pivot("ticker", list(tickers)).agg(F.first("close"))
    return wide.select("trade_date", *[F.col(t).alias(f"close_{t.lower()}") for t in tickers])


CSV_HEADER = ("date", "ticker", "open", "high", "low", "close", "volume")
CSV_TABLE = "price_bars_csv"
# How a NULL cell is spelled in the landed files (an empty string is spelled "").
NULL_MARK = "\\N"


def land_csv(bars: DataFrame, folder: str, files: int | None = None) -> None:
    """Write bars as comma-delimited files, each with a header line, replacing the folder.

    Leading and trailing spaces are kept, NULL is written as ``\\N`` and an empty string
    as ``""``, so the two stay apart when read back. One file per partition unless
    ``files`` asks for a fixed count.
    """
    named = bars.toDF(*CSV_HEADER)
    (
        (named.repartition(files) if files else named)
        .write.mode("overwrite")
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("quoteAll", "false")
        .option("nullValue", NULL_MARK)
        .option("emptyValue", '""')
        .csv(folder)
    )


def declare_csv_table(spark: SparkSession, name: str, folder: str) -> None:
    """An external table over the landed folder, created only when the name is free."""
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {name} (
            trade_date STRING, ticker STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume STRING
        ) USING CSV
        OPTIONS (header 'true', nullValue '{NULL_MARK.replace("\\", "\\\\")}', ignoreLeadingWhiteSpace 'false',
                 ignoreTrailingWhiteSpace 'false')
        LOCATION '{folder}'
        """
    )


def csv_round_trip_job(spark: SparkSession, data_dir: str, folder: str | None = None, files: int | None = None) -> DataFrame:
    """Land the bars as CSV under the shared folder, declare the table, read it back typed."""
    target = folder or f"{shared_root(spark)}/quarry/{CSV_TABLE}"
    bars = read_table(spark, data_dir, "price_bars").select(*BAR_COLUMNS)
    # A small table is one partition; loaders share the work only over several files.
    land_csv(bars, target, files or max(4, bars.rdd.getNumPartitions()))
    # A table belongs to one folder, so its name carries the folder's checksum.
    table = f"{CSV_TABLE}_{zlib.crc32(target.encode()):08x}"
    declare_csv_table(spark, table, target)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def monthly_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bars of each ticker, with the close's change in percent since the month before.

    The opening price is that of the earliest day that has one, the closing price that of the
    latest; the smallest counts where a day has several.
    """
    bars = clean_bars(spark, data_dir)
    number = lambda c: F.when(~F.isnan(c), F.col(c))
    volume = F.when(F.trim("volume").rlike("^[0-9]{1,18}$"), F.col("volume_n"))
    priced = lambda c, value: F.when(number(c).isNotNull(), F.struct("trade_date", value.alias("price")))
    months = bars.groupBy("ticker", F.trunc("trade_date", "month").alias("month")).agg(
        F.count_distinct("trade_date").alias("days"),
        F.min(priced("open", F.col("open"))).price.alias("open"),
        F.max(number("high")).alias("high"),
        F.min(number("low")).alias("low"),
        (-F.max(priced("close", -F.col("close"))).price).alias("close"),
        F.sum(volume).alias("volume"),
    )
    w = Window.partitionBy("ticker").orderBy("month")
    before = F.when(F.lag("month").over(w) == F.add_months("month", -1), F.lag("close").over(w))
    return months.withColumn("_before", before).select(
        *months.columns, F.when(F.col("_before") != 0, 100 * (F.col("close") / F.col("_before") - 1)).alias("change_pct")
    )


# Reference SQL (DuckDB) for the jobs above, over views named like the tables.
_DATE_SQL = (
    "CASE WHEN regexp_full_match(trade_date, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE "
    "WHEN regexp_full_match(trade_date, '\\d{2}/\\d{2}/\\d{4}') THEN try_strptime(trade_date, '%m/%d/%Y')::DATE END"
)
_VOLUME_SQL = "CASE WHEN regexp_full_match(trim(volume), '[0-9]+') THEN TRY_CAST(trim(volume) AS BIGINT) END"
CLEAN_BARS_SQL = f"""
SELECT ticker, {_DATE_SQL} AS trade_date, open, high, low, close, volume, {_VOLUME_SQL} AS volume_n
FROM (SELECT DISTINCT trade_date, ticker, open, high, low, close, volume FROM price_bars)
WHERE {_DATE_SQL} IS NOT NULL
"""

PRICE_LAG_LEAD_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL})
SELECT ticker, trade_date, close,
  lag(close, 1) OVER w AS prev_close, lag(close, 2) OVER w AS prev2_close, lead(close, 1) OVER w AS next_close,
  first_value(close) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_close,
  last_value(close) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_close
FROM b
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ASC NULLS FIRST, close ASC NULLS FIRST, open ASC NULLS FIRST)
"""

PRICE_PARTITION_STATS_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL})
SELECT ticker, trade_date, volume_n AS volume,
  count(*) OVER t AS rows_in_ticker, CAST(sum(volume_n) OVER t AS BIGINT) AS volume_total,
  CASE WHEN sum(volume_n) OVER t <> 0 THEN volume_n * 100.0 / sum(volume_n) OVER t END AS volume_pct,
  min(close) OVER t AS min_close, max(close) OVER t AS max_close, avg(close) OVER t AS avg_close
FROM b WINDOW t AS (PARTITION BY ticker)
"""

PRICE_RANKINGS_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL})
SELECT ticker, trade_date, close,
  CAST(rank() OVER c AS INTEGER) AS rnk, CAST(dense_rank() OVER c AS INTEGER) AS dense_rnk,
  CAST(row_number() OVER d AS INTEGER) AS row_num, cume_dist() OVER c AS cume_dist,
  percent_rank() OVER c AS pct_rank, CAST(ntile(5) OVER d AS INTEGER) AS ntile_5
FROM b
WINDOW c AS (PARTITION BY ticker ORDER BY close DESC NULLS LAST),
       d AS (PARTITION BY ticker ORDER BY close DESC NULLS LAST, trade_date ASC, open ASC)
"""

PRICE_RUNNING_VOLUME_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL})
SELECT ticker, trade_date, volume_n AS volume,
  CASE WHEN volume_n IS NOT NULL THEN CAST(sum(volume_n) OVER (PARTITION BY ticker ORDER BY volume_n ASC NULLS FIRST) AS BIGINT) END
    AS running_volume
FROM b
"""

PRICE_VWAP_SQL = f"""
WITH b AS (SELECT DISTINCT trade_date, ticker, open, high, low, close, volume FROM price_bars),
v AS (SELECT ticker, close, {_VOLUME_SQL} AS vn FROM b)
SELECT ticker, count(*) FILTER (WHERE close IS NOT NULL AND vn IS NOT NULL) AS days,
  CASE WHEN sum(vn) FILTER (WHERE close IS NOT NULL) <> 0
       THEN sum(close * vn) / sum(vn) FILTER (WHERE close IS NOT NULL) END AS vwap
FROM v GROUP BY ticker
"""

PRICE_TOP_VOLUME_DAYS_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL}),
r AS (SELECT ticker, trade_date, volume_n,
        row_number() OVER (PARTITION BY ticker ORDER BY volume_n DESC, trade_date ASC, close ASC NULLS FIRST) AS rk
      FROM b WHERE volume_n IS NOT NULL)
SELECT ticker, CAST(rk AS INTEGER) AS rank, trade_date, volume_n AS volume FROM r WHERE rk <= 3
"""

PRICE_CLOSE_PIVOT_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL}),
c AS (SELECT trade_date, ticker, max(close) AS close FROM b WHERE ticker IN ('AAAA', 'AAAB', 'AAAC') GROUP BY 1, 2)
SELECT trade_date,
  max(close) FILTER (WHERE ticker = 'AAAA') AS close_aaaa,
  max(close) FILTER (WHERE ticker = 'AAAB') AS close_aaab,
  max(close) FILTER (WHERE ticker = 'AAAC') AS close_aaac
FROM c GROUP BY trade_date
"""

PRICE_CSV_ROUND_TRIP_SQL = "SELECT trade_date, ticker, open, high, low, close, volume FROM price_bars"

PRICE_MONTHLY_BARS_SQL = f"""
WITH b AS (
  SELECT ticker, trade_date, CAST(date_trunc('month', trade_date) AS DATE) AS month, CASE WHEN NOT isnan(open) THEN open END AS o,
    CASE WHEN NOT isnan(high) THEN high END AS h, CASE WHEN NOT isnan(low) THEN low END AS l, CASE WHEN NOT isnan(close) THEN close END AS c,
    CASE WHEN regexp_full_match(trim(volume), '[0-9]{{1,18}}') THEN CAST(trim(volume) AS BIGINT) END AS v
  FROM ({CLEAN_BARS_SQL})),
m AS (
  SELECT ticker, month, count(DISTINCT trade_date) AS days, first(o ORDER BY trade_date, o) FILTER (WHERE o IS NOT NULL) AS open, max(h) AS high,
    min(l) AS low, first(c ORDER BY trade_date DESC, c) FILTER (WHERE c IS NOT NULL) AS close, CAST(sum(v) AS BIGINT) AS volume
  FROM b GROUP BY ticker, month)
SELECT m.*, CASE WHEN p.close <> 0 THEN 100 * (m.close / p.close - 1) END AS change_pct
FROM m LEFT JOIN m p ON m.ticker IS NOT DISTINCT FROM p.ticker AND p.month + INTERVAL 1 MONTH = m.month
"""
