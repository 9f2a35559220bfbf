"""Removal of boilerplate lines: those that many different pages of a site carry."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.features import slices
from quarry.session import ensure_checkpoint_dir, ship_package
from quarry.sources.tables import read_table

#: A page's sketch has so many minima; pages that share half of them are near-copies.
MINIMA = 16
WINDOW = 16
NONE = np.uint32(0xFFFFFFFF)
FACTORS = np.random.default_rng(5).integers(1 << 62, 1 << 63, MINIMA, np.uint64) | np.uint64(1)


def line_minima(lines: list[bytes]) -> np.ndarray:
    """For each line the least hashes of its 16-byte windows, by 16 hash functions."""
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    begins = np.cumsum(sizes + WINDOW) - sizes - WINDOW
    code = np.frombuffer(b"".join(line + bytes(WINDOW) for line in lines), np.uint8).astype(np.uint64)
    for width in (1, 2, 4, 8):
        code = code[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + code[width:]
        code ^= code >> np.uint64(31)
    # Every other segment is a line; those between them hold the windows that leave it.
    edges = np.column_stack([begins, begins + np.maximum(1, sizes - WINDOW + 1)]).ravel()
    return np.column_stack([np.minimum.reduceat((code * f) >> np.uint64(32), edges)[::2] for f in FACTORS]).astype(np.uint32)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, max_bytes=1 << 19):
        pages = [list(dict.fromkeys(filter(None, (x.strip(b" ") for x in t.split(b"\n"))))) for t in batch.column("text").cast(pa.binary()).to_pylist()]
        filled = np.flatnonzero([len(lines) > 0 for lines in pages])
        if not len(filled):
            continue
        pages = [pages[i] for i in filled]
        sizes = np.fromiter(map(len, pages), np.int64, len(pages))
        begins = np.cumsum(sizes) - sizes
        minima = line_minima([line for lines in pages for line in lines])
        least = np.minimum.reduceat(minima, begins)
        place = np.where(minima == np.repeat(least, sizes, axis=0), np.arange(len(minima))[:, None], len(minima))
        holder = np.minimum.reduceat(place, begins)
        minima[holder, np.arange(MINIMA)] = NONE
        other = np.minimum.reduceat(minima, begins)
        hashes = [np.array([xxhash.xxh64_intdigest(line, 42) for line in lines], np.uint64).view(np.int64) for lines in pages]
        columns = [pa.array(list(x.astype(np.uint32).view(np.int32)), pa.list_(pa.int32())) for x in (least, holder - begins[:, None], other)]
        kept = batch.take(pa.array(filled))
        yield pa.RecordBatch.from_arrays([kept.column("host"), kept.column("page"), pa.array(hashes, pa.list_(pa.int64())), *columns], ["host", "page", "lines", "least", "holder", "other"])


def different_pages(sketched: DataFrame, keys: list[str]) -> DataFrame:
    """How many ``pages`` there are for each value of ``keys``, near-copies counting as one.

    Each page counts as one divided by the number of pages that share half of its ``sketch``.
    """
    parts = sketched.select(*keys, "page", F.posexplode("sketch").alias("place", "value"))
    shared = parts.groupBy(*keys, "place", "value").agg(F.count("*").alias("alike")).where("alike > 1")
    alike = F.sort_array(F.collect_list(F.coalesce("alike", F.lit(1))), asc=False)[MINIMA // 2 - 1]
    weighed = parts.join(shared, [*keys, "place", "value"], "left").groupBy(*keys, "page").agg(alike.alias("alike"))
    return weighed.groupBy(*keys).agg(F.sum(1 / F.col("alike")).alias("pages"))


def boilerplate_lines(docs: DataFrame, host: str, text: str, max_share: float, min_pages: int) -> DataFrame:
    """For each host, the hashes of the lines on more than ``max_share`` of its pages.

    Near-copies count as one page, so a text that was published many times with small changes
    does not make its own lines look like boilerplate. Whether pages are near-copies is judged
    without the line in question. Blank lines never count. Lines are compared by a 64-bit hash
    of their trimmed text.
    """
    ship_package(docs.sparkSession)
    ensure_checkpoint_dir(docs.sparkSession)
    pages = docs.select(F.col(f"`{host}`").cast("string").alias("host"), F.xxhash64(F.col(f"`{text}`")).alias("page"), F.col(f"`{text}`").alias("text")).where("host IS NOT NULL AND text IS NOT NULL")
    pages = pages.mapInArrow(_sketches, "host string, page long, lines array<long>, least array<int>, holder array<int>, other array<int>")
    pages = pages.groupBy("host", "page").agg(F.first(F.struct("lines", "least", "holder", "other")).alias("x")).select("host", "page", "x.*").checkpoint()
    totals = different_pages(pages.withColumnRenamed("least", "sketch"), ["host"]).withColumnRenamed("pages", "total").checkpoint()
    enough = lambda found: (found >= min_pages) & (found > max_share * F.col("total"))
    counts = pages.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("found")).where(F.col("found") >= min_pages)
    repeated = counts.join(totals, "host").where(enough(F.col("found"))).groupBy("host").agg(F.collect_set("line").alias("repeated"))
    at = F.filter(F.transform("lines", lambda x, i: F.struct(x.alias("line"), i.alias("at"))), lambda x: F.array_contains("repeated", x["line"]))
    judged = pages.join(repeated, "host").select("host", "page", "least", "holder", "other", F.explode(at).alias("x"))
    without = F.transform("least", lambda x, i: F.when(F.get("holder", i) == F.col("x.at"), F.get("other", i)).otherwise(x))
    found = different_pages(judged.select("host", "page", F.col("x.line").alias("line"), without.alias("sketch")), ["host", "line"])
    # The sum of many fractions may fall short of a whole number by rounding.
    return found.join(totals, "host").where(enough(F.col("pages") + 1e-6)).groupBy("host").agg(F.collect_list("line").alias("boilerplate"))


def drop_boilerplate(
    docs: DataFrame, host: str = "source", text: str = "text", max_share: float = 0.001, min_pages: int = 6
) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``; all rows and other columns stay.

    A line goes when more than ``max_share`` of the host's pages hold it, and at least
    ``min_pages`` do, near-copies counting as one page. People rarely write the same line for six
    different pages; the share keeps common short sentences of very large hosts. Rows whose host
    or text is NULL stay as they are; a text made only of boilerplate becomes empty.
    """
    found = boilerplate_lines(docs, host, text, max_share, min_pages).select(
        F.col("host").alias("__host"), F.col("boilerplate").alias("__boilerplate")
    )
    column = F.col(f"`{text}`")
    kept = F.concat_ws("\n", F.filter(F.split(column, "\n"), lambda x: ~F.array_contains("__boilerplate", F.xxhash64(F.trim(x)))))
    cleaned = F.when(F.col("__boilerplate").isNull() | column.isNull(), column).otherwise(kept)
    return docs.join(found, F.col(f"`{host}`") == F.col("__host"), "left").withColumn(text, cleaned).select(*[F.col(f"`{c}`") for c in docs.columns])


def boilerplate_free_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that their source repeats on many pages."""
    return drop_boilerplate(read_table(spark, data_dir, "documents"))
