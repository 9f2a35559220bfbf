"""Training batches of sentence pairs: length batches, padded id arrays, padding moved to the
other side, and batches dealt to shards for each epoch.

Pairs are the i-th user turn with the i-th assistant turn of a conversation, in order of
length. A batch is bounded by its token budget, so windows over one batch stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.batching import length_batches
from quarry.operators.rowindex import global_row_index
from quarry.plans.corpus import EOS_ID, PAD_ID, build_vocabulary, encode, pair_length_filter_job, turn_pairs, word_tokens
from quarry.sources.tables import read_table


def length_batches_job(spark: SparkSession, data_dir: str, max_tokens: int = 4096, max_rows: int | None = None, multiple: int = 1) -> DataFrame:
    """Pairs in length order, batched so that rows times the longest stay within ``max_tokens``."""
    pairs = pair_length_filter_job(spark, data_dir)
    sized = pairs.select("conv_id", "pair_no", (F.col("order") - 1).alias("place"), F.greatest("src_len", "tgt_len").cast("long").alias("size"))
    return length_batches(sized, max_tokens, max_rows, multiple).select("conv_id", "pair_no", F.col("batch_no").cast("int"))


def padding(ids: Column, width: Column, pad: int = PAD_ID) -> Column:
    return F.array_repeat(F.lit(pad), (width - F.size(ids)).cast("int"))


def pad_pairs(pairs: DataFrame, multiple: int = 1, left_source: bool = True, pad: int = PAD_ID) -> DataFrame:
    """Pad ``source`` and ``target`` ids to the longest of their ``batch_no``, rounded up to
    ``multiple``.

    Adds the source's own length, the batch's number of target tokens, and ``prev_output``, the
    target with its final id moved to the front. Sources are padded on the left unless
    ``left_source`` is off, targets always on the right.
    """
    batch = Window.partitionBy("batch_no")
    width = lambda ids: F.ceil(F.max(F.size(ids)).over(batch) / multiple) * multiple
    wide = pairs.select(
        "*", width("source").alias("_source"), width("target").alias("_target"), F.sum(F.size("target")).over(batch).cast("bigint").alias("ntokens")
    )
    source, target = F.col("source"), F.col("target")
    shifted = F.concat(F.slice(target, -1, 1), F.slice(target, F.lit(1), F.size(target) - 1))
    side = [padding(source, F.col("_source"), pad), source]
    return wide.select(
        "conv_id", "pair_no", "batch_no", F.concat(*(side if left_source else side[::-1])).alias("source"), F.size(source).alias("src_length"),
        F.concat(target, padding(target, F.col("_target"), pad)).alias("target"), F.concat(shifted, padding(target, F.col("_target"), pad)).alias("prev_output"), "ntokens",
    )


def pair_ids(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``pair_no``, ``source`` and ``target`` as ids of the conversations' own
    vocabulary, each with an end marker."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    messages = conversations.select(F.struct("conv_id", F.row_number().over(order).alias("message")).alias("doc_id"), "text")
    vocabulary = build_vocabulary(word_tokens(messages))
    pairs, _ = turn_pairs(conversations)
    sides = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("text")) for s in ("source", "target")]))
    texts = pairs.select("conv_id", "pair_no", sides.alias("part")).select(F.struct("conv_id", "pair_no", "part.side").alias("doc_id"), "part.text")
    encoded = encode(texts, word_tokens(texts), vocabulary, -1)
    sides = [F.first(F.when(F.col("doc_id.side") == s, F.col("ids")), ignorenulls=True).alias(s) for s in ("source", "target")]
    return encoded.groupBy("doc_id.conv_id", "doc_id.pair_no").agg(*sides)


def pad_batches_job(spark: SparkSession, data_dir: str, multiple: int = 1, max_tokens: int = 4096) -> DataFrame:
    """Id arrays of all length batches, padded to each batch's longest row."""
    batches = length_batches_job(spark, data_dir, max_tokens)
    return pad_pairs(pair_ids(read_table(spark, data_dir, "conversations")).join(batches, ["conv_id", "pair_no"]), multiple)


def repad(rows: DataFrame, column: str, left: bool = False, pad: int = PAD_ID) -> DataFrame:
    """Strip the padding of ``column`` and put as much of it on the other side.

    Keeps the key columns and adds ``stripped``, the re-padded array, its ``mask`` of tokens, and
    ``positions``, which count tokens from ``pad`` + 1 and are ``pad`` for padding.
    """
    stripped = F.filter(column, lambda i: i != pad)
    count = F.size("stripped")
    fill = lambda value: F.array_repeat(F.lit(value), F.col("_pads"))
    laid = lambda tokens, value: F.concat(fill(value), tokens) if left else F.concat(tokens, fill(value))
    numbers = F.when(count > 0, F.sequence(F.lit(pad + 1), count + pad)).otherwise(F.array().cast("array<int>"))
    parts = rows.withColumn("stripped", stripped).withColumn("_pads", F.size(column) - count)
    return parts.select(
        "conv_id", "pair_no", "stripped", laid(F.col("stripped"), pad).alias("left_padded" if left else "right_padded"),
        laid(F.array_repeat(F.lit(1), count), 0).alias("mask"), laid(numbers, pad).alias("positions"),
    )


def repad_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The left-padded sources of all batches with their padding on the right."""
    return repad(pad_batches_job(spark, data_dir).select("conv_id", "pair_no", "source"), "source")


def deal_to_shards(batches: DataFrame, shards: int = 4, seed: int = 1, epoch: int = 1, start_slot: int = 0) -> DataFrame:
    """Shuffle ``batch_no`` for one epoch and deal the batches round-robin to ``shards``.

    The order follows from ``seed`` + ``epoch`` alone, so a run that goes on at ``start_slot`` gets
    exactly what the earlier one left. Shards that come out one short end with a NULL batch.
    """
    spark = batches.sparkSession
    mixed = batches.select("batch_no", F.xxhash64(F.lit(seed + epoch).cast("long"), F.col("batch_no").cast("long")).alias("_mix"))
    places = global_row_index(mixed, ["_mix", "batch_no"], out="place")
    n = places.count()
    empty = spark.range(n, -(-n // shards) * shards).select(F.lit(None).cast("int").alias("batch_no"), F.col("id").alias("place"))
    dealt = places.select("batch_no", "place").union(empty)
    slot = F.floor(F.col("place") / shards).cast("int")
    return dealt.select((F.col("place") % shards).cast("int").alias("shard"), slot.alias("slot"), "batch_no").where(F.col("slot") >= start_slot)


def shuffle_shards_job(spark: SparkSession, data_dir: str, shards: int = 4, seed: int = 1, epoch: int = 1, start_slot: int = 0) -> DataFrame:
    """The length batches of all pairs, shuffled for one epoch and dealt to shards."""
    return deal_to_shards(length_batches_job(spark, data_dir).select("batch_no").distinct(), shards, seed, epoch, start_slot)
