"""Message-log jobs: click, purchase and device-reading streams, log compaction, partition
statistics, an archive replay and a database change feed.

Each stream job lands the log as bounded segments under the shared folder, runs a
checkpointed Structured Streaming query over it until the log is consumed, and returns the
sink read back as a table. Running a job again with the same ``out`` folder resumes from
its checkpoints.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.rowindex import global_row_index
from quarry.session import shared_folder
from quarry.sources.tables import read_table
from quarry.streaming.logs import (
    SEGMENT_ROWS,
    SEGMENTS_PER_BATCH,
    decode_json,
    is_json_object,
    keep_changed_state,
    land_log_segments,
    log_stream,
    readable_utf8,
    repeatable_unit_score,
    run_available,
    utf8,
)

CLICK_SCHEMA = "email string, timestamp string, uri string, number int"
PURCHASE_SCHEMA = "username string, currency string, amount int"
ACCOUNT_SCHEMA = "status string, balance long"
READING_SCHEMA = "timestamp string, device_id int, sensor_id int, value int"


def _landed(spark: SparkSession, data_dir: str, out: str | None, label: str, max_rows: int = SEGMENT_ROWS) -> tuple[str, str]:
    """The job folder and its landed log (landed once per folder)."""
    root = out or shared_folder(spark, label)
    log = f"{root}/log"
    try:
        spark.read.parquet(log)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        land_log_segments(read_table(spark, data_dir, "topic_log"), log, max_rows)
    return root, log


def _decoded(spark: SparkSession, log: str, topic: str, schema: str) -> DataFrame:
    s = log_stream(spark, log, topic)
    text = utf8("value")
    return s.select("partition", "offset", "key", "value", is_json_object(text).alias("_ok"), decode_json(F.col("value"), schema).alias("m"))


def _quarantine(decoded: DataFrame, root: str) -> None:
    bad = decoded.where(~F.col("_ok")).select("partition", "offset", F.col("value").alias("raw_value"))
    run_available(bad, f"{root}/quarantine", f"{root}/checkpoints/quarantine")


def click_filter_stream_job(spark: SparkSession, data_dir: str, out: str | None = None, min_number: int = 100) -> DataFrame:
    """Publish click events with ``number >= min_number`` as JSON keyed by URI."""
    root, log = _landed(spark, data_dir, out, "click-filter")
    decoded = _decoded(spark, log, "click-events", CLICK_SCHEMA)
    kept = decoded.where(F.col("_ok") & (F.col("m.number") >= min_number))
    published = kept.select(
        "partition", "offset", F.col("m.uri").alias("key"), F.to_json(F.col("m")).alias("value")
    )
    run_available(published, f"{root}/published", f"{root}/checkpoints/published")
    _quarantine(decoded, root)
    back = spark.read.parquet(f"{root}/published").select(
        "partition", "offset", "key", F.from_json("value", CLICK_SCHEMA).alias("m")
    )
    return back.select(
        "partition", "offset", "key", F.col("m.email").alias("email"), F.col("m.timestamp").alias("event_time"),
        F.col("m.uri").alias("uri"), F.col("m.number").alias("number"),
    )


def click_redact_stream_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Forward every decodable click event without its e-mail field, keyed by URI."""
    root, log = _landed(spark, data_dir, out, "click-redact")
    decoded = _decoded(spark, log, "click-events", CLICK_SCHEMA)
    redacted = decoded.where("_ok").select(
        "partition", "offset", F.col("m.uri").alias("key"), F.col("m.timestamp").alias("event_time"),
        F.col("m.uri").alias("uri"), F.col("m.number").alias("number"),
    )
    run_available(redacted, f"{root}/redacted", f"{root}/checkpoints/redacted")
    _quarantine(decoded, root)
    return spark.read.parquet(f"{root}/redacted")


def click_score_stream_job(spark: SparkSession, data_dir: str, out: str | None = None, seed: int = 42) -> DataFrame:
    """Each decodable click event with a score in [0, 1) fixed by seed, partition and offset."""
    root, log = _landed(spark, data_dir, out, "click-score")
    decoded = _decoded(spark, log, "click-events", CLICK_SCHEMA)
    scored = decoded.where("_ok").select(
        "partition", "offset", F.col("m.uri").alias("uri"), F.col("m.number").alias("number"),
        repeatable_unit_score(seed, "partition", "offset").alias("score"),
    )
    run_available(scored, f"{root}/scored", f"{root}/checkpoints/scored")
    return spark.read.parquet(f"{root}/scored")


def purchase_decode_stream_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed purchase records; undecodable messages go to a corrupt-record output."""
    root, log = _landed(spark, data_dir, out, "purchase-decode")
    decoded = _decoded(spark, log, "purchases", PURCHASE_SCHEMA)
    typed = decoded.where("_ok").select(
        "partition", "offset", utf8("key").alias("key"), F.col("m.username").alias("username"),
        F.col("m.currency").alias("currency"), F.col("m.amount").alias("amount"),
    )
    run_available(typed, f"{root}/purchases", f"{root}/checkpoints/purchases")
    _quarantine(decoded, root)
    return spark.read.parquet(f"{root}/purchases")


def large_purchase_publish_job(spark: SparkSession, data_dir: str, out: str | None = None, threshold: int = 100_000) -> DataFrame:
    """Publish purchases of at least ``threshold`` to 'large-purchases', keyed by user name."""
    root, log = _landed(spark, data_dir, out, "large-purchases")
    decoded = _decoded(spark, log, "purchases", PURCHASE_SCHEMA)
    big = decoded.where(F.col("_ok") & (F.col("m.amount") >= threshold))
    published = big.select(
        F.lit("large-purchases").alias("topic"), F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"), F.encode(F.col("m.username"), "UTF-8").alias("key"),
        F.encode(F.to_json(F.col("m")), "UTF-8").alias("value"),
    )
    run_available(published, f"{root}/large-purchases", f"{root}/checkpoints/large-purchases")
    back = spark.read.parquet(f"{root}/large-purchases")
    m = F.from_json(utf8("value"), PURCHASE_SCHEMA)
    return back.select(
        F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"), utf8("key").alias("key"),
        m.username.alias("username"), m.currency.alias("currency"), m.amount.alias("amount"),
    )


AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
READING_AVRO_SCHEMA = (
    '{"type": "record", "name": "reading", "fields": ['
    '{"name": "partition", "type": "int"}, {"name": "offset", "type": "long"}, '
    '{"name": "event_time", "type": ["null", "string"], "default": null}, '
    '{"name": "device_id", "type": ["null", "int"], "default": null}, '
    '{"name": "sensor_id", "type": ["null", "int"], "default": null}, '
    '{"name": "value", "type": ["null", "int"], "default": null}]}'
)


def stream_avro_round_trip_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Device readings written as a stream of flat Avro records and read back as a stream
    decoded with the explicit record schema."""
    root, log = _landed(spark, data_dir, out, "avro-readings")
    decoded = _decoded(spark, log, "device-readings", READING_SCHEMA)
    flat = decoded.where("_ok").select(
        "partition", "offset", F.col("m.timestamp").alias("event_time"), F.col("m.device_id").alias("device_id"),
        F.col("m.sensor_id").alias("sensor_id"), F.col("m.value").alias("value"),
    )
    run_available(flat, f"{root}/avro", f"{root}/checkpoints/avro", fmt=AVRO_FORMAT)
    back = (
        spark.readStream.format(AVRO_FORMAT)
        .schema("partition int, offset bigint, event_time string, device_id int, sensor_id int, value int")
        .option("avroSchema", READING_AVRO_SCHEMA)
        .load(f"{root}/avro")
    )
    run_available(back, f"{root}/decoded", f"{root}/checkpoints/decoded")
    return spark.read.parquet(f"{root}/decoded")


def account_state_compaction_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Newest value per account key, tombstones deleting keys, kept as streaming state.

    A streaming arg-max aggregate keeps one row of state per key in the state store, which
    the checkpoint carries across micro-batches and restarts. Only a missing value deletes a
    key; bytes that are not valid text stay, with replacement characters.
    """
    root, log = _landed(spark, data_dir, out, "account-compaction")
    s = log_stream(spark, log, "account-state").where(F.col("key").isNotNull())
    newest = s.groupBy("key").agg(F.max(F.struct("partition", "offset", "value")).alias("n"))
    table = keep_changed_state(newest, ["key"], f"{root}/compacted", f"{root}/checkpoints/compaction")
    return table.where(F.col("n.value").isNotNull()).select(
        readable_utf8("key").alias("key"), readable_utf8("n.value").alias("value"), F.col("n.partition").alias("partition"), F.col("n.offset").alias("offset")
    )


def event_time(c: str) -> Column:
    """A time without zone from ``YYYY-MM-DDTHH:MM:SS`` text; NULL for anything else."""
    return F.when(F.col(c).rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"), F.col(c)).try_cast("timestamp_ntz")


def state_history(messages: DataFrame) -> DataFrame:
    """From when to when each key had which status and balance.

    ``messages`` has ``key``, ``partition``, ``offset``, ``timestamp``, ``closed``, ``status`` and ``balance``.
    They are numbered in one distributed sort, and each is joined to its neighbour, so a key
    with very many messages is spread over tasks.
    """
    order = ["key", "partition", "offset"]
    numbered = global_row_index(messages, order, out="row")
    before = numbered.select((F.col("row") + 1).alias("row"), *[F.col(c).alias(f"_{c}") for c in ("key", "closed", "status", "balance")])
    goes_on = (F.col("key") == F.col("_key")) & ~F.col("_closed") & F.col("status").eqNullSafe(F.col("_status")) & F.col("balance").eqNullSafe(F.col("_balance"))
    turns = numbered.join(before, "row", "left").where(F.col("closed") | ~F.coalesce(goes_on, F.lit(False))).select(messages.columns)
    numbered = global_row_index(turns, order, out="row")
    after = numbered.select((F.col("row") - 1).alias("row"), F.col("key").alias("_key"), F.col("timestamp").alias("_until"))
    return numbered.join(after, "row", "left").where("NOT closed").select(
        readable_utf8("key").alias("key"), "partition", "offset", "status", "balance",
        F.col("timestamp").alias("valid_from"), F.when(F.col("key") == F.col("_key"), F.col("_until")).alias("valid_to"),
    )


def account_state_history_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The account log as a history of states; a missing value ends a state.

    The stream sets undecodable messages aside and appends the others to a table, from which
    the history is made. So neither batch sizes nor restarts change it.
    """
    root, log = _landed(spark, data_dir, out, "account-history")
    usable = F.col("value").isNull() | is_json_object(utf8("value"))
    messages = log_stream(spark, log, "account-state").where("key IS NOT NULL").select(
        "key", "partition", "offset", "timestamp", "value", usable.alias("_ok"), decode_json(F.col("value"), ACCOUNT_SCHEMA).alias("m")
    )
    _quarantine(messages, root)
    states = messages.where("_ok").select("key", "partition", "offset", "timestamp", F.col("value").isNull().alias("closed"), "m.status", "m.balance")
    run_available(states, f"{root}/states", f"{root}/checkpoints/states")
    return state_history(spark.read.parquet(f"{root}/states"))


def visits(clicks: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Group ``clicks`` (``email``, ``clicked_at``, ``uri``) into visits without longer gaps.

    Clicks of one user within the same stretch of ``gap_seconds`` always share a visit. They are
    added up first, so what is left of a user is bounded by the calendar, not by the clicks.
    """
    second = 86400 * F.datediff("clicked_at", F.lit("1970-01-01").cast("date")).cast("long") + 3600 * F.hour("clicked_at") + 60 * F.minute("clicked_at") + F.second("clicked_at")
    clicks = clicks.withColumn("stretch", F.floor(second / gap_seconds))
    stretches = clicks.groupBy("email", "stretch").agg(F.min("clicked_at").alias("first"), F.max("clicked_at").alias("last"), F.count("*").alias("clicks"))
    w = Window.partitionBy("email").orderBy("stretch")
    joins = F.col("first") <= F.lag("last").over(w) + F.make_dt_interval(secs=F.lit(gap_seconds))
    begun = stretches.withColumn("begun", F.when(~F.coalesce(joins, F.lit(False)), F.col("first")))
    placed = begun.withColumn("visit_start", F.last("begun", ignorenulls=True).over(w))
    totals = placed.groupBy("email", "visit_start").agg(F.max("last").alias("visit_end"), F.sum("clicks").alias("clicks"))
    seen = clicks.where("uri IS NOT NULL").select("email", "stretch", "uri").distinct().join(placed.select("email", "stretch", "visit_start"), ["email", "stretch"])
    pages = seen.groupBy("email", "visit_start").agg(F.count_distinct("uri").alias("pages"))
    return totals.join(pages, ["email", "visit_start"], "left").select("email", "visit_start", "visit_end", "clicks", F.coalesce("pages", F.lit(0)).cast("long").alias("pages"))


def click_sessions_job(spark: SparkSession, data_dir: str, out: str | None = None, gap_seconds: int = 1800) -> DataFrame:
    """Visits of each user, with late clicks in their place and re-delivered ones counted once.

    The stream sets unusable messages aside and remembers every click it has let through; the
    visits are made from the clicks it wrote, so a late one can still join two of them.
    """
    root, log = _landed(spark, data_dir, out, "click-visits")
    decoded = _decoded(spark, log, "click-events", CLICK_SCHEMA)
    clicked_at = event_time("m.timestamp")
    checked = decoded.withColumn("_ok", F.col("_ok") & F.col("m.email").isNotNull() & clicked_at.isNotNull())
    _quarantine(checked, root)
    clicks = checked.where("_ok").select(F.lower("m.email").alias("email"), clicked_at.alias("clicked_at"), "m.uri", "m.number").dropDuplicates()
    run_available(clicks, f"{root}/clicks", f"{root}/checkpoints/clicks")
    return visits(spark.read.parquet(f"{root}/clicks"), gap_seconds)


def device_hourly_readings_job(spark: SparkSession, data_dir: str, out: str | None = None, segments_per_batch: int = SEGMENTS_PER_BATCH) -> DataFrame:
    """Readings per device, sensor and hour: how many, their mean, lowest and highest value.

    Two streams run one after the other. The first sets unusable messages aside and drops
    re-deliveries, for which its state remembers every reading it has let through. The second
    keeps the sums of each hour as state, so a late reading changes its own hour, however
    late it comes.
    """
    root, log = _landed(spark, data_dir, out, "device-hours")
    text = utf8("value")
    messages = log_stream(spark, log, "device-readings", segments_per_batch).select(
        "partition", "offset", "value", is_json_object(text).alias("_ok"), decode_json(F.col("value"), READING_SCHEMA).alias("m")
    )
    taken_at = event_time("m.timestamp")
    usable = F.col("_ok") & taken_at.isNotNull() & F.col("m.device_id").isNotNull() & F.col("m.sensor_id").isNotNull() & F.col("m.value").isNotNull()
    checked = messages.withColumn("_ok", F.coalesce(usable, F.lit(False)))
    _quarantine(checked, root)
    readings = checked.where("_ok").select(taken_at.alias("taken_at"), "m.device_id", "m.sensor_id", "m.value").dropDuplicates()
    run_available(readings, f"{root}/readings", f"{root}/checkpoints/readings")
    once = spark.readStream.schema("taken_at timestamp_ntz, device_id int, sensor_id int, value int").parquet(f"{root}/readings")
    hours = once.groupBy("device_id", "sensor_id", F.date_trunc("hour", "taken_at").cast("timestamp_ntz").alias("hour_start")).agg(
        F.count("value").alias("readings"), F.avg("value").alias("mean_value"), F.min("value").alias("min_value"), F.max("value").alias("max_value")
    )
    return keep_changed_state(hours, ["device_id", "sensor_id", "hour_start"], f"{root}/hours", f"{root}/checkpoints/hours")


def topic_partition_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_table(spark, data_dir, "topic_log")
    return log.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


def topic_replay_archive_job(
    spark: SparkSession, data_dir: str, out: str | None = None, max_messages: int = 10_000
) -> DataFrame:
    """Append the whole log to an archive in batches of at most ``max_messages``."""
    root, log = _landed(spark, data_dir, out, "replay-archive", max_rows=max_messages)
    s = log_stream(spark, log, segments_per_batch=1).select("key", "value", "topic", "partition", "offset", "timestamp")
    run_available(s, f"{root}/archive", f"{root}/checkpoints/archive")
    return spark.read.parquet(f"{root}/archive")


# Reference SQL (DuckDB) for the jobs above, over views named like the tables.
_OBJ = "json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'"

CLICK_FILTER_STREAM_SQL = f"""
SELECT "partition", "offset", json_extract_string(decode(value), '$.uri') AS key,
  json_extract_string(decode(value), '$.email') AS email, json_extract_string(decode(value), '$.timestamp') AS event_time,
  json_extract_string(decode(value), '$.uri') AS uri, TRY_CAST(json_extract(decode(value), '$.number') AS INTEGER) AS number
FROM topic_log WHERE topic = 'click-events' AND value IS NOT NULL AND {_OBJ}
  AND TRY_CAST(json_extract(decode(value), '$.number') AS INTEGER) >= 100
"""

CLICK_REDACT_STREAM_SQL = f"""
SELECT "partition", "offset", json_extract_string(decode(value), '$.uri') AS key,
  json_extract_string(decode(value), '$.timestamp') AS event_time, json_extract_string(decode(value), '$.uri') AS uri,
  TRY_CAST(json_extract(decode(value), '$.number') AS INTEGER) AS number
FROM topic_log WHERE topic = 'click-events' AND value IS NOT NULL AND {_OBJ}
"""

PURCHASE_DECODE_STREAM_SQL = f"""
SELECT "partition", "offset", decode(key) AS key, json_extract_string(decode(value), '$.username') AS username,
  json_extract_string(decode(value), '$.currency') AS currency, TRY_CAST(json_extract(decode(value), '$.amount') AS INTEGER) AS amount
FROM topic_log WHERE topic = 'purchases' AND value IS NOT NULL AND {_OBJ}
"""

LARGE_PURCHASE_PUBLISH_SQL = f"""
SELECT "partition", "offset", json_extract_string(decode(value), '$.username') AS key,
  json_extract_string(decode(value), '$.username') AS username,
  json_extract_string(decode(value), '$.currency') AS currency, TRY_CAST(json_extract(decode(value), '$.amount') AS INTEGER) AS amount
FROM topic_log WHERE topic = 'purchases' AND value IS NOT NULL AND {_OBJ}
  AND TRY_CAST(json_extract(decode(value), '$.amount') AS INTEGER) >= 100000
"""

STREAM_AVRO_ROUND_TRIP_SQL = f"""
SELECT "partition", "offset", json_extract_string(decode(value), '$.timestamp') AS event_time,
  TRY_CAST(json_extract(decode(value), '$.device_id') AS INTEGER) AS device_id,
  TRY_CAST(json_extract(decode(value), '$.sensor_id') AS INTEGER) AS sensor_id,
  TRY_CAST(json_extract(decode(value), '$.value') AS INTEGER) AS value
FROM topic_log WHERE topic = 'device-readings' AND value IS NOT NULL AND {_OBJ}
"""

ACCOUNT_STATE_COMPACTION_SQL = """
SELECT key, value, "partition", "offset" FROM (
  SELECT decode(key) AS key, decode(value) AS value, "partition", "offset",
    row_number() OVER (PARTITION BY decode(key) ORDER BY "partition" DESC, "offset" DESC) AS rn
  FROM topic_log WHERE topic = 'account-state' AND key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""

TOPIC_PARTITION_STATS_SQL = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
  count(*) FILTER (WHERE key IS NULL) AS null_keys, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM topic_log GROUP BY 1, 2
"""

TOPIC_REPLAY_ARCHIVE_SQL = 'SELECT key, value, topic, "partition", "offset", timestamp FROM topic_log'

DEVICE_HOURLY_READINGS_SQL = f"""
WITH m AS (SELECT decode(value) AS v FROM topic_log WHERE topic = 'device-readings' AND value IS NOT NULL AND {_OBJ}),
r AS (SELECT DISTINCT CAST(json_extract_string(v, '$.timestamp') AS TIMESTAMP) AS taken_at, CAST(json_extract(v, '$.device_id') AS INTEGER) AS device_id,
        CAST(json_extract(v, '$.sensor_id') AS INTEGER) AS sensor_id, CAST(json_extract(v, '$.value') AS INTEGER) AS value
      FROM m WHERE regexp_full_match(json_extract_string(v, '$.timestamp'), '\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d')
        AND json_type(v, '$.device_id') IN ('UBIGINT', 'BIGINT') AND json_type(v, '$.sensor_id') IN ('UBIGINT', 'BIGINT')
        AND json_type(v, '$.value') IN ('UBIGINT', 'BIGINT'))
SELECT device_id, sensor_id, date_trunc('hour', taken_at) AS hour_start, count(*) AS readings, avg(value) AS mean_value,
  min(value) AS min_value, max(value) AS max_value
FROM r GROUP BY 1, 2, 3
"""

ACCOUNT_STATE_HISTORY_SQL = f"""
WITH m AS (
  SELECT decode(key) AS key, "partition", "offset", timestamp, value IS NULL AS closed,
    CASE WHEN json_type(decode(value), '$.status') = 'VARCHAR' THEN json_extract_string(decode(value), '$.status') END AS status,
    CASE WHEN json_type(decode(value), '$.balance') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(decode(value), '$.balance') AS BIGINT) END AS balance
  FROM topic_log WHERE topic = 'account-state' AND key IS NOT NULL AND (value IS NULL OR ({_OBJ}))),
p AS (SELECT *, lag(closed, 1, true) OVER w AS was_closed, lag(status) OVER w AS old_status, lag(balance) OVER w AS old_balance
      FROM m WINDOW w AS (PARTITION BY key ORDER BY "partition", "offset")),
t AS (SELECT *, lead(timestamp) OVER (PARTITION BY key ORDER BY "partition", "offset") AS valid_to FROM p
      WHERE closed OR was_closed OR status IS DISTINCT FROM old_status OR balance IS DISTINCT FROM old_balance)
SELECT key, "partition", "offset", status, balance, timestamp AS valid_from, valid_to FROM t WHERE NOT closed
"""

CLICK_SESSIONS_SQL = f"""
WITH c AS (
  SELECT DISTINCT lower(json_extract_string(v, '$.email')) AS email, TRY_CAST(json_extract_string(v, '$.timestamp') AS TIMESTAMP) AS clicked_at,
    CASE WHEN json_type(v, '$.uri') = 'VARCHAR' THEN json_extract_string(v, '$.uri') END AS uri,
    CASE WHEN json_type(v, '$.number') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$.number') AS INTEGER) END AS number
  FROM (SELECT decode(value) AS v FROM topic_log WHERE topic = 'click-events' AND value IS NOT NULL AND {_OBJ})
  WHERE json_type(v, '$.email') = 'VARCHAR' AND json_type(v, '$.timestamp') = 'VARCHAR'
    AND regexp_full_match(json_extract_string(v, '$.timestamp'), '\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d')),
s AS (SELECT *, CASE WHEN clicked_at - lag(clicked_at) OVER (PARTITION BY email ORDER BY clicked_at) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
      FROM c WHERE clicked_at IS NOT NULL),
v AS (SELECT *, sum(begins) OVER (PARTITION BY email ORDER BY clicked_at) AS visit FROM s)
SELECT email, min(clicked_at) AS visit_start, max(clicked_at) AS visit_end, count(*) AS clicks, count(DISTINCT uri) AS pages FROM v GROUP BY email, visit
"""
