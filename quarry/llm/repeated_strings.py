"""Removal of strings that an earlier document has too, by the order of their suffixes.

Texts are cut into short pieces that overlap, so that every string of the wanted length lies
whole in a piece, and equal strings meet in one task. There, the suffixes of all pieces are put
in order by as many bytes as a string has, so that equal strings are neighbours.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.features import slices, small_batches
from quarry.session import shared_folder, ship_package
from quarry.sources.tables import read_table

LENGTH = 50
#: Strings meet by the smallest hash of their parts of this length.
PART = 16
WINDOWS = LENGTH - PART + 1
#: Neighbours in the order of suffixes that are compared at once.
BLOCK = 1 << 16
#: Pieces that are sorted together, at least; all pieces with one anchor stay together.
PIECES_AT_ONCE = 8_000
NO_ID = np.iinfo(np.int64).max
#: An anchor in more rows than this is common, or in more than its share of all text.
COMMON_ROWS, MAX_COMMON = 100_000, 1_000_000


def rolling_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A 48-bit hash of every part of ``size`` bytes, put together from parts of 1, 2, 4, …"""
    base = 0x100000001B3
    power = text.astype(np.uint64) + np.uint64(1)
    found, covered, width = None, 0, 1
    while width <= size:
        if size & width:
            if found is None:
                found = power
            else:
                n = len(power) - covered
                found = found[:n] * np.uint64(pow(base, width, 1 << 64)) + power[covered:]
            covered += width
        power = power[: len(power) - width] * np.uint64(pow(base, width, 1 << 64)) + power[width:]
        width *= 2
    found = (found ^ found >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return ((found ^ found >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(16)).astype(np.int64)


def pieces_of(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, start, number of strings and anchor of each piece of the joined texts.

    A piece holds neighbouring strings with the same anchor, the smallest hash of their parts.
    """
    empty = np.zeros(0, np.int64)
    if len(text) < LENGTH:
        return empty, empty, empty, empty
    low, width = rolling_hashes(text, PART), 1
    while 2 * width <= WINDOWS:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = WINDOWS - width
    anchor = np.minimum(low[: len(low) - rest], low[rest:])
    # Strings that reach into the next document are none.
    sizes = np.diff(ends, prepend=0)
    document = np.repeat(np.arange(len(ends)), sizes)
    at = np.flatnonzero(document[: len(anchor)] == document[LENGTH - 1 :])
    anchor = anchor[at]
    first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
    count = np.diff(np.append(first, len(at)))
    # Long runs of one anchor, as in a repeated character, are cut as well.
    parts = -(-count // WINDOWS)
    offset = WINDOWS * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    first, count = np.repeat(first, parts) + offset, np.minimum(np.repeat(count, parts) - offset, WINDOWS)
    return document[at[first]], at[first] - (ends - sizes)[document[at[first]]], count, anchor[first]


def suffix_order(pieces: Sequence[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece and start of every suffix that holds ``length`` bytes, in the order of those bytes.

    The last array tells which suffixes begin otherwise than the one above them.
    """
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    counts = np.maximum(sizes - length + 1, 0)
    piece = np.repeat(np.arange(len(pieces)), counts)
    start = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    text = np.frombuffer(b"".join(pieces), np.uint8)
    suffixes = np.lib.stride_tricks.sliding_window_view(text, length)[(np.cumsum(sizes) - sizes)[piece] + start]
    order = np.argsort(suffixes.view(f"S{length}").ravel())
    differs = np.ones(len(order), bool)
    for begin in range(1, len(order), BLOCK):
        rows = suffixes[order[begin - 1 : begin + BLOCK]]
        differs[begin : begin + BLOCK] = np.any(rows[1:] != rows[:-1], axis=1)
    return piece[order], start[order], differs


def first_documents(pieces: Sequence[bytes], documents: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each piece (row) and start in it (column), the smallest document with that string.

    ``documents`` gives each piece's own. Starts without a whole string hold ``NO_ID``.
    """
    piece, start, differs = suffix_order(pieces, length)
    smallest = np.minimum.reduceat(documents[piece], np.flatnonzero(differs))
    found = np.full((len(pieces), max(map(len, pieces)) - length + 1), NO_ID)
    found[piece, start] = smallest[np.cumsum(differs) - 1]
    return found


def _joined(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a batch, and where each ends."""
    texts = batch.column("text").cast(pa.binary())
    return np.frombuffer(b"".join(texts.to_pylist()), np.uint8), np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's anchors, every one once."""
    for batch in slices(batches, max_bytes=1 << 20):
        document, _, _, anchor = pieces_of(*_joined(batch))
        order = np.lexsort((anchor, document))
        document, anchor = document[order], anchor[order]
        fresh = (np.diff(anchor, prepend=-1) != 0) | (np.diff(document, prepend=-1) != 0)
        keys = batch.column("key").to_numpy()[document[fresh]]
        yield pa.RecordBatch.from_arrays([pa.array(anchor[fresh]), pa.array(keys)], ["anchor", "key"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows in order those with the anchor, but not the text, of a row beside them.

    The first and last row of a batch stay in any case, as their neighbours are not at hand.
    """
    for batch in batches:
        anchor, key = (batch.column(c).to_numpy() for c in ("anchor", "key"))
        shared = (anchor[1:] == anchor[:-1]) & (key[1:] != key[:-1])
        keep = np.append(True, shared) | np.append(shared, True)
        yield batch.filter(pa.array(keep[: len(anchor)]))


def _wanted(batch: pa.RecordBatch, document: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Which pieces have an anchor that is listed for their text."""
    lists = batch.column("anchors")
    listed = lists.flatten().to_numpy()
    names = np.unique(listed)
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    place = np.minimum(np.searchsorted(names, anchor), len(names) - 1)
    pairs = owner * len(names) + np.searchsorted(names, listed)
    return (names[place] == anchor) & np.isin(document * len(names) + place, pairs)


def _piece_ids(pieces: Sequence[bytes]) -> np.ndarray:
    """48-bit hashes; with the anchor they tell pieces apart."""
    return (np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(pieces)) >> np.uint64(16)).astype(np.int64)


def _cut(batches: Iterator[pa.RecordBatch], common: Broadcast, with_bytes: bool) -> Iterator[pa.RecordBatch]:
    """The pieces of each text whose anchor is listed for it.

    With their bytes, equal pieces of a batch are one row with the smallest document.
    """
    for batch in slices(batches, max_bytes=1 << 20):
        text, ends = _joined(batch)
        pieces = pieces_of(text, ends)
        keep = _wanted(batch, pieces[0], pieces[3])
        document, start, count, anchor = (x[keep] for x in pieces)
        # Strings with a common anchor go one by one, each under a hash of its own.
        alone = np.isin(anchor, common.value)
        times = np.where(alone, count, 1)
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        document, anchor, alone, start = (np.repeat(x, times) for x in (document, anchor, alone, start))
        start, count = start + step, np.where(alone, 1, np.repeat(count, times))
        at = (ends - np.diff(ends, prepend=0))[document] + start
        data = text.tobytes()
        strings = [data[a:b] for a, b in zip(at.tolist(), (at + count + LENGTH - 1).tolist())]
        ids = _piece_ids(strings)
        anchor = np.where(alone, ids, anchor)
        keys, documents = (batch.column(c).to_numpy()[document] for c in ("key", "document"))
        if not with_bytes:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (keys, documents, start.astype(np.int32), anchor, ids)], ["key", "document", "start", "anchor", "piece_id"]
            )
            continue
        order = np.lexsort((documents, ids, anchor))
        fresh = np.ones(len(order), bool)
        fresh[1:] = (np.diff(anchor[order]) != 0) | (np.diff(ids[order]) != 0)
        first = order[fresh]
        uses = np.diff(np.append(np.flatnonzero(fresh), len(order)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor[first]), pa.array([strings[i] for i in first.tolist()], pa.binary()), pa.array(documents[first]), pa.array(uses)],
            ["anchor", "piece", "document", "uses"],
        )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Order pieces, sorted by anchor, and list the first document of each string."""
    known: dict[tuple[int, bytes], list[int]] = {}
    last = None
    for batch in batches:
        for anchor, piece, document, uses in zip(*(c.to_pylist() for c in batch.columns)):
            if anchor != last and len(known) >= PIECES_AT_ONCE:
                yield _first_runs(known)
                known = {}
            last = anchor
            if (found := known.get((anchor, piece))) is None:
                known[anchor, piece] = [document, uses]
            else:
                found[0], found[1] = min(found[0], document), found[1] + uses
    if known:
        yield _first_runs(known)


def _first_runs(known: dict[tuple[int, bytes], list[int]]) -> pa.RecordBatch:
    """Runs of starts with one first document; pieces from which nothing can go are left out."""
    anchors, pieces = zip(*known)
    documents, uses = np.array(list(known.values()), np.int64).T
    first = first_documents(pieces, documents)
    whole = first != NO_ID
    matters = np.flatnonzero((uses > 1) | np.any(whole & (first < documents[:, None]), axis=1))
    first, whole = first[matters], whole[matters]
    change = np.ones(first.shape, bool)
    change[:, 1:] = (first[:, 1:] != first[:, :-1]) | (whole[:, 1:] != whole[:, :-1])
    piece, begin = np.nonzero(change)
    end = np.where(np.diff(piece, append=-1) == 0, np.append(begin[1:], 0)[: len(begin)], first.shape[1])
    keep = whole[piece, begin]
    piece, begin, end = piece[keep], begin[keep], end[keep]
    runs = pa.StructArray.from_arrays([pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(first[piece, begin])], ["begin", "end", "document"])
    offsets = np.concatenate([[0], np.cumsum(np.bincount(piece, minlength=len(matters)))]).astype(np.int32)
    names = [pieces[i] for i in matters.tolist()]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.array(anchors)[matters]), pa.array(_piece_ids(names)), pa.ListArray.from_arrays(pa.array(offsets), runs)], ["anchor", "piece_id", "runs"]
    )


def _remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans, which may overlap, out of each text."""
    for batch in slices(batches, max_bytes=1 << 20):
        rows = []
        for text, spans in zip(batch.column("text").cast(pa.binary()), batch.column("spans").to_pylist()):
            data, removed, n_spans = text.as_py(), 0, 0
            if spans:
                change = np.zeros(len(data) + 1, np.int64)
                begins, ends = np.array([(s["begin"], s["end"]) for s in spans]).T
                np.add.at(change, begins, 1)
                np.add.at(change, ends, -1)
                covered = np.cumsum(change)[:-1] > 0
                removed, n_spans = int(covered.sum()), int((np.diff(covered, prepend=False) & covered).sum())
                data = np.frombuffer(data, np.uint8)[~covered].tobytes()
            rows.append((data, removed, n_spans))
        kept, removed, n_spans = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), batch.column("document"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(n_spans, pa.int64())],
            ["key", "document", "kept", "n_removed", "n_spans"],
        )


def _spans(docs: DataFrame, texts: DataFrame, common_rows: int | None) -> DataFrame:
    """For each text the byte ranges that texts of smaller documents have too."""
    spark = docs.sparkSession
    path = shared_folder(spark, "shared-anchors")
    anchors = docs.select("key", "text").mapInArrow(_anchors, "anchor long, key long")
    anchors.repartitionByRange("anchor", "key").sortWithinPartitions("anchor", "key").mapInArrow(_shared, "anchor long, key long").write.parquet(path)
    shared = spark.read.parquet(path)
    # No more than MAX_COMMON anchors can exceed their share of all rows.
    common_rows = common_rows or max(COMMON_ROWS, shared.count() // MAX_COMMON)
    common = shared.groupBy("anchor").count().where(F.col("count") > common_rows).select("anchor").toArrow()
    common = spark.sparkContext.broadcast(common.column("anchor").to_numpy())
    wanted = texts.join(shared.groupBy("key").agg(F.collect_set("anchor").alias("anchors")), "key")
    cut = lambda with_bytes: functools.partial(_cut, common=common, with_bytes=with_bytes)
    pieces = wanted.mapInArrow(cut(True), "anchor long, piece binary, document long, uses long")
    compared = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _compare, "anchor long, piece_id long, runs array<struct<begin: int, end: int, document: long>>"
    )
    places = wanted.mapInArrow(cut(False), "key long, document long, start int, anchor long, piece_id long")
    earlier = F.filter("runs", lambda r: r.document < F.col("document"))
    spans = F.transform(earlier, lambda r: F.struct((r.begin + F.col("start")).alias("begin"), (r.end + F.col("start") + LENGTH - 1).alias("end")))
    found = places.join(compared, ["anchor", "piece_id"]).select("key", spans.alias("spans")).where(F.size("spans") > 0)
    return found.groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def without_repeats(docs: DataFrame, digest: bool = False, common_rows: int | None = None) -> DataFrame:
    """Remove every byte of ``text`` that lies in a string of 50 bytes which also starts in a
    document with a smaller ``doc_id``.

    One row for each row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (stretches removed) and ``kept``, the remaining bytes, or with ``digest`` their SHA-256 as
    ``kept_sha256``. Strings are judged on the texts as they came. A NULL text counts as empty,
    a missing ``doc_id`` as larger than any, and rows that share a ``doc_id`` take nothing from
    each other. Equal texts are compared once, told apart by a 64-bit hash. Strings whose anchor
    lies in more than ``common_rows`` texts are dealt out one by one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    small_batches(spark)
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("document"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("text"))
    texts = docs.groupBy("key").agg(F.min("document").alias("document"), F.first("text").alias("text"))
    cut = texts.join(_spans(docs, texts, common_rows), "key", "left").mapInArrow(
        _remaining, "key long, document long, kept binary, n_removed long, n_spans long"
    )
    name, value = ("kept_sha256", lambda kept: F.sha2(kept, 256)) if digest else ("kept", lambda kept: kept)
    cut = cut.select("key", F.col("document").alias("first"), value(F.col("kept")).alias(name), "n_removed", "n_spans")
    # A later copy of a whole text keeps nothing, unless it is too short to hold a string.
    copied = (F.col("document") > F.col("first")) & (F.col("n_bytes") >= LENGTH)
    rows = docs.select("doc_id", "document", "key", F.octet_length("text").cast("long").alias("n_bytes"))
    return rows.join(cut, "key").select(
        "doc_id",
        "n_bytes",
        F.when(copied, F.col("n_bytes")).otherwise(F.col("n_removed")).alias("n_removed"),
        F.when(copied, F.lit(1)).otherwise(F.col("n_spans")).alias("n_spans"),
        F.when(copied, value(F.lit(b""))).otherwise(F.col(name)).alias(name),
    )


def unrepeated_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of earlier ones, as a checksum."""
    return without_repeats(read_table(spark, data_dir, "documents"), digest=True)
