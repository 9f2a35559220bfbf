"""Ride jobs against DuckDB over the same tables, on the regular and the odd copy."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows
from quarry.plans import rides

CASES = [
    (rides.clean_durations_job, rides.RIDES_CLEAN_DURATIONS_SQL),
    (rides.price_summary_job, rides.RIDES_PRICE_SUMMARY_SQL),
    (rides.car_stats_job, rides.RIDES_CAR_STATS_SQL),
    (rides.car_region_medians_job, rides.RIDES_CAR_REGION_MEDIANS_SQL),
    (rides.duration_ranking_job, rides.RIDES_DURATION_RANKING_SQL),
    (rides.near_miss_history_job, rides.RIDES_NEAR_MISS_HISTORY_SQL),
    (rides.region_share_job, rides.RIDES_REGION_SHARE_SQL),
    (rides.fleet_load_job, rides.RIDES_FLEET_LOAD_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_overnight_ride_is_repaired(spark):
    df = spark.createDataFrame(
        [(1, 1, "c", "r", "2023-06-01 23:50:00", "2023-06-01 00:10:00", 1, 1.0, 1.0, 0),
         (2, 1, "c", "r", "2023-06-01 10:00:00", "2023-06-01 10:00:00", 1, 1.0, 1.0, 0),
         (3, 1, "c", "r", "2023-06-01 10:00:00", "2023-06-31 10:00:00", 1, 1.0, 1.0, 0)],
        "ride_id bigint, user_id bigint, car_id string, region string, start_time string, end_time string, "
        "riders int, price double, rating double, near_misses int",
    )
    got = {r["ride_id"]: r["duration_s"] for r in rides.clean_durations(df).collect()}
    assert got == {1: 1200.0}
    kept = {r["ride_id"]: r["duration_s"] for r in rides.clean_durations(df, keep_all=True).collect()}
    assert kept == {1: 1200.0, 2: None, 3: None}


def test_durations_do_not_depend_on_the_session_time_zone(spark):
    """A made-up ride across the night when clocks change in New York."""
    schema = "ride_id long, car_id string, region string, start_time string, end_time string, riders int, price double, rating double, near_misses int"
    made_up = spark.createDataFrame([(1, "c", "r", "2020-03-08 01:30:00", "2020-03-08 03:30:00", 1, 1.0, 1.0, 0), (2, "c", "r", "2020-03-08 23:30:00", "2020-03-08 02:30:00", 1, 1.0, 1.0, 0)], schema)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert {r.ride_id: r.duration_s for r in rides.clean_durations(made_up).collect()} == {1: 7200.0, 2: 10800.0}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_rides_that_follow_each_other_do_not_overlap(spark):
    """Made-up rides: two in a row across an hour, and a long one of another region."""
    made_up = spark.sql("""SELECT region, 'c' AS car_id, CAST(b AS TIMESTAMP_NTZ) AS start_ts, CAST(e AS TIMESTAMP_NTZ) AS end_ts FROM VALUES
        (' North', '2020-01-01 09:50:00', '2020-01-01 10:10:00'), ('north', '2020-01-01 10:10:00', '2020-01-01 10:30:00'),
        (NULL, '2020-01-01 23:00:00', '2020-01-02 01:00:00'), (NULL, '2020-01-01 23:59:59', '2020-01-02 00:00:00') AS t(region, b, e)""")
    got = {(r.region, r.hour_start.hour): (r.rides, r.cars, r.busy_s, r.peak_rides) for r in rides.fleet_load(made_up).collect()}
    assert got == {("north", 9): (1, 1, 600, 1), ("north", 10): (2, 1, 1800, 1), (None, 23): (2, 1, 3601, 2), (None, 0): (1, 1, 3600, 1)}
