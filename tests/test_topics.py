"""Message-log jobs against DuckDB, plus restart, batch-size and score properties."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows
from quarry.plans import topics as T

CASES = [
    (T.click_filter_stream_job, T.CLICK_FILTER_STREAM_SQL),
    (T.click_redact_stream_job, T.CLICK_REDACT_STREAM_SQL),
    (T.purchase_decode_stream_job, T.PURCHASE_DECODE_STREAM_SQL),
    (T.large_purchase_publish_job, T.LARGE_PURCHASE_PUBLISH_SQL),
    (T.stream_avro_round_trip_job, T.STREAM_AVRO_ROUND_TRIP_SQL),
    (T.account_state_compaction_job, T.ACCOUNT_STATE_COMPACTION_SQL),
    (T.device_hourly_readings_job, T.DEVICE_HOURLY_READINGS_SQL),
    (T.account_state_history_job, T.ACCOUNT_STATE_HISTORY_SQL),
    (T.click_sessions_job, T.CLICK_SESSIONS_SQL),
    (T.topic_partition_stats_job, T.TOPIC_PARTITION_STATS_SQL),
    (T.topic_replay_archive_job, T.TOPIC_REPLAY_ARCHIVE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_restart_repeats_nothing(spark, sf001):
    out = tempfile.mkdtemp(prefix="click-")
    first = T.click_filter_stream_job(spark, sf001, out=out).count()
    again = T.click_filter_stream_job(spark, sf001, out=out)
    assert again.count() == first
    assert again.select("partition", "offset").distinct().count() == first
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.count() > 0 and quarantined.select("partition", "offset").distinct().count() == quarantined.count()


def test_replay_batches_are_bounded(spark, sf001):
    out = tempfile.mkdtemp(prefix="replay-")
    T.topic_replay_archive_job(spark, sf001, out=out, max_messages=500)
    sizes = [r["c"] for r in spark.read.parquet(f"{out}/log").groupBy(F.input_file_name()).agg(F.count(F.lit(1)).alias("c")).collect()]
    assert max(sizes) <= 500


def test_scores_are_repeatable_and_in_unit_interval(spark, sf001):
    a = T.click_score_stream_job(spark, sf001)
    b = T.click_score_stream_job(spark, sf001)
    j = a.join(b.withColumnRenamed("score", "s2"), ["partition", "offset"])
    assert j.where(F.col("score") != F.col("s2")).count() == 0
    assert j.count() == a.count()
    assert a.where((F.col("score") < 0) | (F.col("score") >= 1)).count() == 0


def test_redacted_output_holds_no_email(spark, sf001):
    df = T.click_redact_stream_job(spark, sf001)
    assert "email" not in df.columns
    hits = df.where(F.concat_ws("|", *[F.col(c).cast("string") for c in df.columns]).contains("@"))
    assert hits.count() == 0


def test_a_late_click_joins_two_visits(spark):
    """Made-up clicks: gaps of exactly 30 minutes and of one second more."""
    at = lambda email, times: [(email, t, "/a" if i % 2 else None) for i, t in enumerate(times)]
    rows = at("x", ["10:00:00", "10:30:00", "11:00:01"]) + at("y", ["10:00:00", "10:50:00", "10:25:00"])
    clicks = spark.createDataFrame(rows, "email string, t string, uri string").selectExpr("email", "CAST('2020-01-01 ' || t AS TIMESTAMP_NTZ) AS clicked_at", "uri")
    got = sorted((r.email, str(r.visit_start.time()), str(r.visit_end.time()), r.clicks, r.pages) for r in T.visits(clicks).collect())
    assert got == [("x", "10:00:00", "10:30:00", 2, 1), ("x", "11:00:01", "11:00:01", 1, 0), ("y", "10:00:00", "10:50:00", 3, 1)]


def test_history_begins_a_state_anew_after_its_end(spark):
    """Made-up account messages; a repeated state starts nothing, unless the account was closed."""
    rows = [(b"k", 0, 1, 1, False, "a", 5), (b"k", 0, 2, 2, False, "a", 5), (b"k", 0, 3, 3, True, None, None), (b"k", 0, 4, 4, True, None, None),
            (b"k", 1, 0, 5, False, "a", 5), (b"k", 1, 1, 6, False, None, 5), (b"l", 0, 5, 7, False, None, 5)]
    messages = spark.createDataFrame(rows, "key binary, partition int, offset long, timestamp long, closed boolean, status string, balance long")
    got = sorted((r.key, r.partition, r.offset, r.valid_from, r.valid_to) for r in T.state_history(messages).collect() if r.key == "k")
    assert got == [("k", 0, 1, 1, 3), ("k", 1, 0, 5, 6), ("k", 1, 1, 6, None)]
    assert T.state_history(messages).count() == 4
