"""Ride-log jobs: duration repair, price summaries, per-car and per-region statistics,
duration ranking and a single car's history.

Repeated rows share a ``ride_id`` and are copies, so :func:`distinct_rides` keeps one row
per id with a plain ``dropDuplicates`` (a map-side combined aggregate).

Medians are exact (``percentile`` at 0.5). Its buffer holds one count per distinct value of a
group, merged map-side, so a car that takes most rides still costs only as much memory as
it has distinct prices (cents over the price range), not as many rows as it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import plain_timestamp
from quarry.operators.aggregates import group_share, summary_stats
from quarry.operators.quantiles import exact_median
from quarry.operators.rowindex import global_row_index
from quarry.sources.tables import read_table


def distinct_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rides").dropDuplicates(["ride_id"])


def normal_region(c: str = "region"):
    """Region names compared without surrounding white space and case."""
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def second_of_day(c: str):
    return 3600 * F.hour(c) + 60 * F.minute(c) + F.second(c)


def clean_durations(rides: DataFrame, keep_all: bool = False) -> DataFrame:
    """Parsed start and end times, overnight ends moved a day on, and the duration in
    seconds. Rides with a missing time or zero length are dropped unless ``keep_all``."""
    start, end = plain_timestamp("start_time"), plain_timestamp("end_time")
    typed = rides.select("*", start.alias("start_ts"), end.alias("_end"))
    fixed = F.when(F.col("_end") < F.col("start_ts"), F.col("_end") + F.expr("INTERVAL 1 DAY")).otherwise(F.col("_end"))
    timed = typed.withColumn("end_ts", fixed).withColumn("duration_s", 86400 * F.datediff("end_ts", "start_ts") + second_of_day("end_ts") - second_of_day("start_ts"))
    usable = F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull() & (F.col("end_ts") != F.col("start_ts"))
    if keep_all:
        timed = timed.withColumn("duration_s", F.when(usable, F.col("duration_s")))
    else:
        timed = timed.where(usable)
    return timed.select(
        "ride_id", "car_id", "region", "start_ts", "end_ts", F.col("duration_s").cast("double"), "riders", "price", "rating",
        "near_misses",
    )


def clean_durations_job(spark: SparkSession, data_dir: str, keep_all: bool = False) -> DataFrame:
    return clean_durations(distinct_rides(spark, data_dir), keep_all)


def price_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = summary_stats(distinct_rides(spark, data_dir), "price")
    return s.select(
        F.col("count").alias("rides"),
        F.col("sum").alias("total"),
        F.col("min").alias("min_price"),
        F.col("max").alias("max_price"),
        "median",
        "stddev",
    )


def car_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rides = distinct_rides(spark, data_dir)
    return rides.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum("price").alias("price_sum"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
        F.avg("price").alias("price_mean"),
        exact_median("price").alias("price_median"),
        exact_median("rating").alias("rating_median"),
    )


def car_region_medians_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rides = distinct_rides(spark, data_dir).withColumn("region", normal_region())
    return rides.groupBy("car_id", "region").agg(
        F.count(F.lit(1)).alias("rides"),
        exact_median("price").alias("price_median"),
        exact_median("rating").alias("rating_median"),
        exact_median(F.col("near_misses").cast("double")).alias("near_misses_median"),
    )


def duration_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-tie ranks of duration and a longest-first position, from one distributed sort.

    The rides are range-partitioned by (duration, ride_id descending) and numbered; the
    position longest-first is the same numbering read from the other end, and a tie group's
    mean rank is the midpoint of its first and last number.
    """
    rides = clean_durations_job(spark, data_dir).select("ride_id", "duration_s")
    numbered = global_row_index(rides, [F.col("duration_s").asc(), F.col("ride_id").desc()], out="_i")
    numbered = numbered.cache()
    # The ride count is one number, read once and used as a literal.
    n = numbered.count()
    ties = numbered.groupBy("duration_s").agg(((F.min("_i") + F.max("_i")) / 2.0 + 1.0).alias("duration_rank"))
    out = numbered.join(ties, "duration_s").select(
        "ride_id", "duration_s", "duration_rank", (F.lit(n) - F.col("_i")).cast("bigint").alias("position")
    )
    return out


def near_miss_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rides of the car with the most near misses on one ride (smallest car id on ties)."""
    rides = distinct_rides(spark, data_dir)
    worst = rides.agg(F.min(F.struct(-F.col("near_misses"), F.col("car_id"))).alias("w")).select(F.col("w.car_id").alias("car_id"))
    # ``worst`` is a single row, so broadcasting it is safe at any table size.
    return rides.join(F.broadcast(worst), "car_id", "left_semi").select(
        "ride_id", "car_id", "region", "start_time", "end_time", "near_misses"
    )


def region_share_job(spark: SparkSession, data_dir: str, min_riders: int | None = None) -> DataFrame:
    rides = distinct_rides(spark, data_dir)
    if min_riders is not None:
        rides = rides.where(F.col("riders") >= min_riders)
    shares = group_share(rides.withColumn("region", normal_region()), "region", "price")
    return shares.select("region", F.col("mean").alias("mean_price"), "share_pct")


def fleet_load(timed: DataFrame) -> DataFrame:
    """Rides under way, cars in use, driving time and the most rides at one moment, for each
    region and hour.

    ``timed`` has ``region``, ``car_id``, ``start_ts`` and ``end_ts``. A ride is cut into one piece
    for each hour it touches. Starts and ends are added up by second first, so the running
    number of rides is taken over at most 3,601 rows of an hour, however busy a region is.
    """
    into_hour = lambda c: 60 * F.minute(c) + F.second(c)
    hour = lambda c: F.col(c) - F.make_dt_interval(mins=F.minute(c), secs=F.second(c))
    rides = timed.where("end_ts > start_ts").withColumn("region", normal_region()).withColumn("last_ts", F.expr("end_ts - INTERVAL 1 SECOND"))
    rides = rides.withColumn("first_hour", hour("start_ts")).withColumn("last_hour", hour("last_ts"))
    pieces = rides.withColumn("hour_start", F.explode(F.sequence("first_hour", "last_hour", F.expr("INTERVAL 1 HOUR")))).select(
        "region", "hour_start", "car_id",
        F.when(F.col("hour_start") == F.col("first_hour"), into_hour("start_ts")).otherwise(0).alias("begin"),
        F.when(F.col("hour_start") == F.col("last_hour"), into_hour("last_ts") + 1).otherwise(3600).alias("end"),
    )
    totals = pieces.groupBy("region", "hour_start").agg(
        F.count("*").alias("rides"), F.count_distinct("car_id").alias("cars"), F.sum(F.col("end") - F.col("begin")).alias("busy_s")
    )
    steps = F.inline(F.array(F.struct(F.col("begin").alias("second"), F.lit(1).alias("step")), F.struct(F.col("end").alias("second"), F.lit(-1).alias("step"))))
    changes = pieces.select("region", "hour_start", steps).groupBy("region", "hour_start", "second").agg(F.sum("step").alias("step"))
    under_way = F.sum("step").over(Window.partitionBy("region", "hour_start").orderBy("second"))
    peaks = changes.withColumn("under_way", under_way).groupBy(F.col("region").alias("_region"), F.col("hour_start").alias("_hour")).agg(F.max("under_way").alias("peak_rides"))
    same = F.col("region").eqNullSafe(F.col("_region")) & (F.col("hour_start") == F.col("_hour"))
    return totals.join(peaks, same).drop("_region", "_hour")


def fleet_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_load(clean_durations_job(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above, over views named like the tables.
_DISTINCT_RIDES_SQL = "SELECT DISTINCT * FROM rides"
_TS_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
)
_TIMED_SQL = f"""
SELECT *, epoch(end_ts) - epoch(start_ts) AS duration_s FROM (
  SELECT *, CASE WHEN e < start_ts THEN e + INTERVAL 1 DAY ELSE e END AS end_ts FROM (
    SELECT *, {_TS_SQL.format(c="start_time")} AS start_ts, {_TS_SQL.format(c="end_time")} AS e FROM ({_DISTINCT_RIDES_SQL})))
WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND end_ts <> start_ts
"""

RIDES_CLEAN_DURATIONS_SQL = f"""
SELECT ride_id, car_id, region, start_ts, end_ts, CAST(duration_s AS DOUBLE) AS duration_s, riders, price, rating, near_misses
FROM ({_TIMED_SQL})
"""

RIDES_PRICE_SUMMARY_SQL = f"""
SELECT count(price) AS rides, sum(price) AS total, min(price) AS min_price, max(price) AS max_price,
  quantile_cont(price, 0.5) AS median, stddev_samp(price) AS stddev
FROM ({_DISTINCT_RIDES_SQL})
"""

RIDES_CAR_STATS_SQL = f"""
SELECT car_id, count(*) AS rides, sum(price) AS price_sum, min(price) AS price_min, max(price) AS price_max,
  avg(price) AS price_mean, quantile_cont(price, 0.5) AS price_median, quantile_cont(rating, 0.5) AS rating_median
FROM ({_DISTINCT_RIDES_SQL}) GROUP BY car_id
"""

RIDES_CAR_REGION_MEDIANS_SQL = f"""
SELECT car_id, lower(trim(region)) AS region, count(*) AS rides, quantile_cont(price, 0.5) AS price_median,
  quantile_cont(rating, 0.5) AS rating_median, quantile_cont(CAST(near_misses AS DOUBLE), 0.5) AS near_misses_median
FROM ({_DISTINCT_RIDES_SQL}) GROUP BY 1, 2
"""

RIDES_DURATION_RANKING_SQL = f"""
SELECT ride_id, CAST(duration_s AS DOUBLE) AS duration_s,
  CAST(avg(rn) OVER (PARTITION BY duration_s) AS DOUBLE) AS duration_rank,
  row_number() OVER (ORDER BY duration_s DESC, ride_id ASC) AS position
FROM (SELECT ride_id, duration_s, row_number() OVER (ORDER BY duration_s) AS rn FROM ({_TIMED_SQL}))
"""

RIDES_NEAR_MISS_HISTORY_SQL = f"""
WITH r AS ({_DISTINCT_RIDES_SQL}),
t AS (SELECT min(car_id) AS car_id FROM r WHERE near_misses = (SELECT max(near_misses) FROM r))
SELECT ride_id, car_id, region, start_time, end_time, near_misses FROM r WHERE car_id = (SELECT car_id FROM t)
"""

RIDES_REGION_SHARE_SQL = f"""
WITH m AS (SELECT lower(trim(region)) AS region, avg(price) AS mean_price FROM ({_DISTINCT_RIDES_SQL}) GROUP BY 1)
SELECT region, mean_price, 100 * mean_price / sum(mean_price) OVER () AS share_pct FROM m
"""

RIDES_FLEET_LOAD_SQL = f"""
WITH h AS (
  SELECT lower(trim(region)) AS region, car_id, start_ts, end_ts,
    unnest(generate_series(date_trunc('hour', start_ts), end_ts - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS hour_start
  FROM ({_TIMED_SQL}) WHERE end_ts > start_ts),
p AS (SELECT region, hour_start, car_id, greatest(start_ts, hour_start) AS b, least(end_ts, hour_start + INTERVAL 1 HOUR) AS e FROM h),
m AS (SELECT region, hour_start, b, e, car_id,
        (SELECT count(*) FROM p q WHERE q.region = p.region AND q.hour_start = p.hour_start AND q.b <= p.b AND q.e > p.b) AS under_way FROM p)
SELECT region, hour_start, count(*) AS rides, count(DISTINCT car_id) AS cars, CAST(sum(epoch(e) - epoch(b)) AS BIGINT) AS busy_s, max(under_way) AS peak_rides
FROM m GROUP BY region, hour_start
"""
