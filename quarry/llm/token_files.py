"""Token ids of documents in ORC files, in ascending order of document id.

ORC stores the ids with integer run-length encoding, keeps minimum and maximum per row group,
and gets a Bloom filter on the document id. Readers can so take stripes in parallel and skip
those without a wanted document.
"""

from __future__ import annotations

import functools
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import shared_folder, ship_package
from quarry.sources.tables import read_table

SCHEMA = "doc_id long, part int, part_start long, n_tokens int, tokens array<int>"
MAX_CHUNKS = 1_000_000


class ChunkIds(dict):
    """Token ids, as packed 32-bit integers, of text between white space.

    The tokenizer never joins text across white space and drops the white space itself, so a
    text's ids are those of its chunks in order, and each chunk is encoded once.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)

    def __missing__(self, chunk: bytes) -> bytes:
        ids = self[chunk] = array("I", self.tokenizer.encode(chunk.decode(), add_special_tokens=False).ids).tobytes()
        return ids


@functools.lru_cache(maxsize=1)
def chunk_ids(tokenizer_file: str) -> ChunkIds:
    return ChunkIds(tokenizer_file)


def _encode(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    known = chunk_ids(tokenizer_file)
    end = array("I", [end_id]).tobytes()
    part, start = TaskContext.get().partitionId(), 0
    for batch in batches:
        if len(known) > MAX_CHUNKS:
            known.clear()
        packed = [b"".join(map(known.__getitem__, text.split())) + end for text in batch.column("text").cast(pa.binary()).to_pylist()]
        lengths = np.array([len(x) // 4 for x in packed], np.int64)
        ends = np.cumsum(lengths)
        values = pa.array(np.frombuffer(b"".join(packed), "<i4"))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(np.full(len(packed), part, np.int32)),
                pa.array(start + ends - lengths),
                pa.array(lengths.astype(np.int32)),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), values),
            ],
            ["doc_id", "part", "part_start", "n_tokens", "tokens"],
        )
        start += int(ends[-1]) if len(ends) else 0


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, stripe_bytes: int = 16 << 20) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write ORC files below ``path``.

    A NULL text counts as empty and gives the end id alone. Rows with a NULL ``doc_id`` come
    first; rows that share a ``doc_id`` are ordered by a hash of their text, and may lie in
    several files. Tokenizers drop white space, so only for tokenizers that do is this exact.
    """
    ship_package(docs.sparkSession)
    ordered = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .withColumn("spread", F.rand(1))
        .repartitionByRange("doc_id", "tie", "spread")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
    )
    encode = functools.partial(_encode, tokenizer_file=tokenizer_file, end_id=end_id)
    (
        ordered.mapInArrow(encode, SCHEMA)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", "1000")
        .option("orc.stripe.size", str(stripe_bytes))
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents in the files below ``path``: ``doc_id``, ``start``, ``n_tokens``, ``tokens``.

    ``start`` counts the ids of all documents before this one, over all files. For that, one
    total per file is gathered and joined back.
    """
    files = spark.read.schema(SCHEMA).orc(path)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("offset"))
    return files.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("part_start")).alias("start"), F.col("n_tokens").cast("long"), "tokens"
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column("tokens")
        values = tokens.values.to_numpy().astype("<u4", copy=False)
        ends = tokens.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def with_checksums(tokens: DataFrame) -> DataFrame:
    """The rows of :func:`read_token_files` with a CRC-32 of the ids in place of the ids."""
    return tokens.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read these back and return each one's checksum."""
    path = shared_folder(spark, "tokens")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_token_files(read_table(spark, data_dir, "documents"), path, os.path.join(folder, "word_bpe_49k.json"))
    return with_checksums(read_token_files(spark, path))
