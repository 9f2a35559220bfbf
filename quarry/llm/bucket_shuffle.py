"""Random order for a whole table in two passes, and its division into equal shards.

Pass one scatters the records over buckets that fit in a task's memory, by a seeded hash.
Pass two puts each bucket in random order with a Fisher-Yates shuffle and writes it. The
buckets, one after the other, are the shuffled table; a shard is a run of that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import shared_folder
from quarry.sources.tables import read_table

RECORD_OVERHEAD = 16


def record_size(text: Column) -> Column:
    """Bytes of a record: its text in UTF-8 (none for NULL) and a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_OVERHEAD


def write_shuffled(
    docs: DataFrame, path: str, shards: int, text_column: str = "text", bucket_bytes: int = 16 << 20, seed: int = 20
) -> DataFrame:
    """Write ``docs`` in random order below ``path`` and return the written buckets.

    The result has the columns ``bucket``, ``position`` (from 0 in each bucket) and ``record``,
    a struct of all columns of ``docs``, so no name can clash. The hash takes the row's place
    in the scan, not its content: repeated rows and repeated keys scatter like any others.
    An empty table gives an empty result. There are at least as many buckets as shards.
    """
    total = docs.agg(F.sum(record_size(F.col(text_column)))).first()[0] or 0
    buckets = max(shards, -(-total // bucket_bytes))
    scattered = docs.select(
        F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(buckets)).cast("int").alias("bucket"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"),
    )
    (
        scattered.repartitionById(buckets, F.col("bucket"))
        .groupBy("bucket")
        .agg(F.collect_list("record").alias("records"))
        .select("bucket", F.posexplode(F.shuffle("records", seed)).alias("position", "record"))
        .write.parquet(path)
    )
    return docs.sparkSession.read.schema(f"bucket int, position int, record {docs.select(F.struct('*')).schema[0].dataType.simpleString()}").parquet(path)


def assign_shards(shuffled: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to the buckets of :func:`write_shuffled`.

    Shard counts differ by one row at most, and slots run from 0 without a gap. Only the row
    count of each bucket is gathered, one small row for every ``bucket_bytes`` of input.
    """
    counts = shuffled.groupBy("bucket").agg(F.count("*").alias("rows"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = counts.select(
        "bucket",
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"),
        F.sum("rows").over(everything).alias("total"),
    )
    place = F.col("offset") + F.col("position")
    shard = F.expr(f"(offset + position) * {shards} div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return (
        shuffled.join(F.broadcast(offsets), "bucket")
        .withColumn("shard", shard.cast("int"))
        .withColumn("slot", (place - first).cast("long"))
        .select("shard", "slot", "record")
    )


def document_shards_job(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Put all documents, in random order, into shards of equal row counts."""
    docs = read_table(spark, data_dir, "documents")
    shuffled = write_shuffled(docs, shared_folder(spark, "shuffled"), shards)
    text = F.col("record.text")
    return assign_shards(shuffled, shards).select(
        F.col("record.doc_id").alias("doc_id"),
        record_size(text).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
