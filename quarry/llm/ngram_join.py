"""Groups of near-duplicate documents by the Jaccard similarity of their word n-grams.

Documents and n-grams span a sparse incidence matrix, whose product with its own transpose holds
the overlap of every two documents. Only a part of that product is formed:

* Rows that are equal are one row.
* A row with more than a fifth of its columns to itself is similar to no other and is left out.
* Two rows can only be similar enough if they share one of the first columns of both, taken
  with the common columns last. So the product starts with those columns, in blocks.
* A pair whose sizes, or whose columns still to come, cannot give the overlap it needs is
  dropped. For the others the full overlap is counted.
* Links only serve to join groups. The rows of a column are first held against one of them,
  then, in turns, those outside the column's largest group against one of its members. After
  that, all pairs that still lie in different groups are formed.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.features import WordHashes, slices, small_batches
from quarry.session import shared_folder, ship_package
from quarry.sources.tables import read_table

NGRAM = 5
MAX_WORDS = 200_000
#: So many n-grams at most are ranked as common; the ranking only orders the columns.
MAX_COMMON = 500_000
#: So often at most are groups joined by way of single members before all pairs are formed.
MAX_TURNS = 4
#: Bits of the sketch that tells most unlike sets apart before their n-grams are moved.
SKETCH_BITS = 1024
SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)
SETS = "doc_id long, size int, node long, ngrams binary"
POSTINGS = "ngram long, part int, size int, node long, place int"
SHARED = "ngram long, size int, node long, place int, first_size int, first_node long, first_place int, several boolean"
#: Bytes of an n-gram's hash. Two unlike n-grams of a pair of long sets meet once in a million pairs.
HASH_BYTES = 6


def ngram_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; of the whole text if it has fewer."""
    count = min(NGRAM, len(words))
    if not count:
        return np.zeros(0, np.uint64)
    runs = len(words) - count + 1
    total = np.full(runs, count, np.uint64)
    for i in range(count):
        total += words[i : i + runs] * SPREAD[i]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return np.unique((total ^ (total >> np.uint64(32))) >> np.uint64(64 - 8 * HASH_BYTES))


def pack(ngrams: np.ndarray) -> bytes:
    return ngrams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def unpack(packed) -> np.ndarray:
    """The hashes that :func:`pack` wrote, in the same order."""
    narrow = np.frombuffer(packed, np.uint8).reshape(-1, HASH_BYTES)
    wide = np.zeros((len(narrow), 8), np.uint8)
    wide[:, :HASH_BYTES] = narrow
    return wide.view("<u8").ravel()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in slices(batches, max_bytes=2 << 20):
        if len(hashes) > MAX_WORDS:
            hashes.clear()
        sets = []
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            words = (text or b"").lower().split()
            sets.append(ngram_set(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))))
        packed = [pack(s) for s in sets]
        nodes = [xxhash.xxh3_64_intdigest(p) - (1 << 63) if p else None for p in packed]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int32()), pa.array(nodes, pa.int64()), pa.array(packed, pa.binary())],
            ["doc_id", "size", "node", "ngrams"],
        )


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "ngrams", 8 << 20):
        ngrams, found = np.unique(unpack(b"".join(batch.column("ngrams").to_pylist())).view(np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(ngrams[found > 1]), pa.array(found[found > 1])], ["ngram", "found"])


def common_ngrams(sets: DataFrame, min_found: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The most common n-grams, sorted, and how often each was found."""
    found = sets.select("ngrams").mapInArrow(_repeated, "ngram long, found long").groupBy("ngram").agg(F.sum("found").alias("found"))
    rows = found.where(F.col("found") >= min_found).orderBy(F.desc("found"), "ngram").limit(MAX_COMMON).toPandas()
    ngrams, counts = rows["ngram"].to_numpy(np.int64).view(np.uint64), rows["found"].to_numpy(np.int64)
    order = np.argsort(ngrams)
    return ngrams[order], counts[order]


def _open_ngrams(batches: Iterator[pa.RecordBatch], common: np.ndarray, share: float) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "ngrams", 4 << 20):
        nodes, first = np.unique(batch.column("node").to_numpy(), return_index=True)
        own = [unpack(batch.column("ngrams")[at].as_buffer()) for at in first.tolist()]
        size = np.array([len(o) for o in own], np.int64)
        ngram, row = np.concatenate([np.zeros(0, np.uint64), *own]), np.repeat(np.arange(len(own)), size)
        looked_up = ngram < np.uint64(share * (1 << 8 * HASH_BYTES))
        ngram, row = ngram[looked_up], row[looked_up]
        if len(common):
            rare = common[np.minimum(np.searchsorted(common, ngram), len(common) - 1)] != ngram
            ngram, row = ngram[rare], row[rare]
        needed = np.bincount(row, minlength=len(own)) - size // 5
        # A set that needs none is reported by a row of its own, below all hashes.
        free = np.flatnonzero(needed <= 0)
        row = np.concatenate([row, free])
        ngram = np.concatenate([ngram.view(np.int64), nodes[free] | np.int64(-(1 << 63))])
        yield pa.RecordBatch.from_arrays([pa.array(ngram), pa.array(nodes[row]), pa.array(needed[row].astype(np.int32))], ["ngram", "node", "needed"])


def _found_elsewhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted rows, how many n-grams of each set are in another set too."""
    held = None
    for batch in itertools.chain(batches, [None]):
        if batch is None and held is None:
            return
        if batch is not None and not batch.num_rows:
            continue
        rows = [c.to_numpy() for c in batch.columns] if batch is not None else [h[:0] for h in held]
        if held is not None:
            rows = [np.concatenate([h, r]) for h, r in zip(held, rows)]
        # The last n-gram may go on, so its rows wait for the next batch.
        end = int(np.searchsorted(rows[0], rows[0][-1])) if batch is not None else len(rows[0])
        held = [r[end:].copy() for r in rows]
        ngram, node, needed = (r[:end] for r in rows)
        if not end:
            continue
        begins = np.concatenate([[True], ngram[1:] != ngram[:-1]])
        fresh = begins | np.concatenate([[True], node[1:] != node[:-1]])
        column = np.cumsum(begins) - 1
        found = np.flatnonzero(fresh & ((np.bincount(column, fresh) > 1)[column] | (ngram < 0)))
        nodes, first, counts = np.unique(node[found], return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(counts), pa.array(needed[found][first])], ["node", "found", "needed"])


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = [unpack(packed.as_buffer()) for packed in batch.column("ngrams")]
        bits = [np.packbits(np.bincount((o % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS).astype(np.uint8) & 1).tobytes() for o in own]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([len(o) for o in own], pa.int32()), pa.array(bits, pa.binary())], ["node", "size", "sketch"])


def _near_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(batch.num_rows, -1) for c in ("sketch_a", "sketch_b"))
        near = 9 * np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64) <= batch.column("sizes").to_numpy()
        yield batch.select(["a", "b"]).filter(pa.array(near))


def drop_distant_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` without many of those that differ in too many n-grams.

    Each bit of a sketch tells whether an odd number of a set's n-grams fall on it. An n-gram
    that only one of two sets holds changes one bit, so no similar pair is dropped.
    """
    sketches = sets.mapInArrow(_sketches, "node long, size int, sketch binary")
    side = lambda name: sketches.select(F.col("node").alias(name), F.col("size").alias(f"size_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"), "sketch_a", "sketch_b")
    return joined.mapInArrow(_near_sketches, "a long, b long")


def of_nodes(sets: DataFrame, wanted: DataFrame, broadcast_rows: int = 2_000_000) -> DataFrame:
    """One row for each of the ``wanted`` nodes, with its ``ngrams``.

    The list of nodes is broadcast while it is shorter than ``broadcast_rows`` (16 MB), and
    joined by a shuffle beyond that.
    """
    if wanted.count() <= broadcast_rows:
        wanted = F.broadcast(wanted)
    return sets.join(wanted, "node", "left_semi").groupBy("node").agg(F.first("ngrams").alias("ngrams"))


def with_possible_partners(sets: DataFrame, share: float) -> DataFrame:
    """The distinct ``sets`` of which enough n-grams are in other sets, written to a table.

    A set that is similar enough to another one has at most a fifth of its n-grams alone. They
    are counted in the first ``share`` of all hashes, where a fifth of the whole set is already
    too many. Common n-grams are known to be elsewhere and need no count.
    """
    spark = sets.sparkSession
    common, _ = common_ngrams(sets)
    rows = sets.select("node", "ngrams").mapInArrow(functools.partial(_open_ngrams, common=common, share=share), "ngram long, node long, needed int")
    found = rows.repartition("ngram").sortWithinPartitions("ngram", "node").mapInArrow(_found_elsewhere, "node long, found long, needed int")
    wanted = found.groupBy("node").agg(F.sum("found").alias("found"), F.max("needed").alias("needed")).where("found >= needed").select("node").checkpoint()
    path = shared_folder(spark, "ngram-candidates")
    of_nodes(sets, wanted).write.parquet(path)
    return spark.read.schema("node long, ngrams binary").parquet(path)


def _postings(batches: Iterator[pa.RecordBatch], common: tuple[np.ndarray, np.ndarray], part_rows: int) -> Iterator[pa.RecordBatch]:
    ngrams, counts = common
    for batch in slices(batches, "ngrams", 4 << 20):
        nodes, first = np.unique(batch.column("node").to_numpy(), return_index=True)
        columns: list[list[np.ndarray]] = [[], [], [], [], []]
        for row, (node, at) in enumerate(zip(nodes, first.tolist())):
            own = unpack(batch.column("ngrams")[at].as_buffer())
            size = len(own)
            parts = np.full(size, -1, np.int32)
            if len(ngrams):
                place = np.minimum(np.searchsorted(ngrams, own), len(ngrams) - 1)
                found = np.where(ngrams[place] == own, counts[place], 0)
                if found.any():
                    order = np.argsort(found, kind="stable")
                    own, found = own[order], found[order]
                    parts = np.where(found > part_rows, row % (found // part_rows + 1), -1).astype(np.int32)
            length = size - (4 * size + 4) // 5 + 1
            for column, values in zip(columns, (own[:length].view(np.int64), parts[:length], np.full(length, size, np.int32), np.full(length, node), np.arange(length, dtype=np.int32))):
                column.append(values)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["ngram", "part", "size", "node", "place"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted postings, those that are not alone in their column, with the column's first.

    ``several`` tells that the column has more than these two. A column that is dealt out in
    parts may go on elsewhere, so all of its postings stay and count as several.
    """
    held, done = None, 0
    for batch in itertools.chain(batches, [None]):
        if batch is None and (held is None or done):
            return
        if batch is not None and not batch.num_rows:
            continue
        new = [c.to_numpy() for c in batch.columns] if batch is not None else [h[:0] for h in held]
        rows = [np.concatenate([h, r]) for h, r in zip(held, new)] if held is not None else new
        ngram, part, size, node, place = rows
        begins = np.concatenate([[True], (ngram[1:] != ngram[:-1]) | (part[1:] != part[:-1])])
        fresh = begins | np.concatenate([[True], node[1:] != node[:-1]])
        first = np.maximum.accumulate(np.where(begins, np.arange(len(ngram)), 0))
        column = np.cumsum(begins) - 1
        several = (np.bincount(column, fresh) > 2)[column] | (part >= 0)
        if done:
            several[column == 0] = True
        # The last column may go on: while it has one or two rows, they wait for the next batch.
        end = len(ngram) if batch is None or several[-1] else first[-1]
        keep = fresh & (~begins | (part >= 0))
        keep[:done] = keep[end:] = False
        k, f = np.flatnonzero(keep), first[keep]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (ngram[k], size[k], node[k], place[k], size[f], node[f], place[f], several[k])],
            ["ngram", "size", "node", "place", "first_size", "first_node", "first_place", "several"],
        )
        waiting = np.flatnonzero(fresh[end:]) + end if end < len(ngram) else np.unique([first[-1], len(ngram) - 1])
        held, done = [r[waiting].copy() for r in rows], len(waiting) if end == len(ngram) else 0


def may_link(size_a: str, place_a: str, size_b: str, place_b: str):
    """Whether two sets can reach a similarity of 0.8 if this is the first n-gram they share."""
    rest = F.least(F.col(size_a) - F.col(place_a), F.col(size_b) - F.col(place_b))
    return 9 * rest >= 4 * (F.col(size_a) + F.col(size_b))


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for a, b in zip(batch.column("ngrams_a"), batch.column("ngrams_b")):
            a, b = unpack(a.as_buffer()), unpack(b.as_buffer())
            at = np.minimum(np.searchsorted(b, a), len(b) - 1)
            overlap = int((b[at] == a).sum())
            linked.append(100 * overlap >= 80 * (len(a) + len(b) - overlap))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def count_overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full overlap gives a similarity of 0.8 or more.

    Only the sets that occur in a pair are moved.
    """
    used = of_nodes(sets, pairs.select("a").union(pairs.select("b")).distinct().toDF("node").checkpoint())
    side = lambda name: used.select(F.col("node").alias(name), F.col("ngrams").alias(f"ngrams_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "ngrams_a", "ngrams_b").mapInArrow(_linked, "a long, b long")


def ordered_pair(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def columns_of_several_groups(entries: DataFrame, groups: DataFrame, turn: int = 0) -> DataFrame:
    """``entries`` in columns whose rows lie in different groups, with their ``component``.

    ``largest`` is the column's largest group and ``pivot`` one of its rows, another one in
    each column and each ``turn``.
    """
    entries = entries.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    member = F.struct(F.xxhash64("ngram", "node", F.lit(turn)).alias("draw"), "node", "size", "place")
    members = entries.groupBy("ngram", "component").agg(F.count("*").alias("rows"), F.min(member).alias("pivot"))
    columns = members.groupBy("ngram").agg(F.max(F.struct("rows", "component", "pivot")).alias("largest"), F.count("*").alias("groups"))
    columns = columns.where("groups > 1").select("ngram", F.col("largest.component").alias("largest"), F.col("largest.pivot").alias("pivot"))
    return entries.join(columns, "ngram")


def pairs_with_pivots(entries: DataFrame) -> DataFrame:
    """Each row outside a column's largest group with the pivot of that group."""
    pairs = entries.where("component <> largest").where(may_link("size", "place", "pivot.size", "pivot.place"))
    return pairs.select(*ordered_pair("node", "pivot.node")).distinct()


def pairs_between_groups(entries: DataFrame) -> DataFrame:
    """All pairs of different groups that can still be similar.

    What two sets share outside the columns seen here is at most the larger of their rests, so
    a pair needs the difference to the overlap it lacks from the columns seen.
    """
    others = entries.where("component <> largest").select("ngram", *[F.col(c).alias(f"{c}_b") for c in ("size", "node", "place", "component")])
    pairs = entries.join(others, "ngram").where("component <> component_b AND (component = largest OR node < node_b)")
    pairs = pairs.where("5 * least(size, size_b) >= 4 * greatest(size, size_b)").groupBy(*ordered_pair("node", "node_b")).agg(
        F.count("*").alias("seen"), F.first(F.col("size") + F.col("size_b")).alias("sizes"), F.first(F.greatest("size", "size_b")).alias("larger")
    )
    return pairs.where("9 * (seen + (4 * larger + 4) div 5 - 1) >= 4 * sizes").select("a", "b")


def similar_groups(docs: DataFrame, part_rows: int = 1000) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``size`` and ``component_id``.

    Words are parted by ASCII white space and compared without regard to the case of A-Z.
    ``size`` is the number of distinct runs of five words. A text without words has size 0 and
    links with nothing, so ``component_id`` is its own id. Rows that repeat a ``doc_id`` are
    told apart by their text; a group without any id has a NULL ``component_id``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    small_batches(spark)
    path = shared_folder(spark, "ngram-sets")
    docs.select("doc_id", "text").mapInArrow(_sets, SETS).write.parquet(path)
    everything = spark.read.schema(SETS).parquet(path)
    # The first look, at a part of the n-grams, leaves few sets for the second, at all of them.
    sets = with_possible_partners(with_possible_partners(everything.where("node IS NOT NULL"), 0.3), 1.0)

    postings = sets.mapInArrow(functools.partial(_postings, common=common_ngrams(sets), part_rows=part_rows), POSTINGS)
    blocks = postings.repartition("ngram", "part").sortWithinPartitions("ngram", "part", "size", "node")
    path = shared_folder(spark, "ngram-shared")
    blocks.mapInArrow(_shared, SHARED).write.parquet(path)
    shared = spark.read.schema(SHARED).parquet(path)

    first_pairs = shared.where("node <> first_node").where(may_link("size", "place", "first_size", "first_place"))
    first_pairs = first_pairs.select(*ordered_pair("node", "first_node")).distinct().checkpoint()
    links = count_overlaps(first_pairs, sets).checkpoint()
    groups = connected_components(links)

    # The two rows of a column that has no others need no further look once their overlap is counted.
    open_columns = shared.where(F.col("several") | ~may_link("size", "place", "first_size", "first_place"))
    entries = open_columns.select("ngram", "size", "node", "place").union(open_columns.select("ngram", "first_size", "first_node", "first_place")).distinct()
    known = first_pairs
    for turn in range(MAX_TURNS):
        entries = columns_of_several_groups(entries.select("ngram", "size", "node", "place"), groups, turn).checkpoint()
        pairs = pairs_with_pivots(entries).join(known, ["a", "b"], "left_anti").checkpoint()
        links = count_overlaps(pairs, sets).checkpoint()
        if not links.isEmpty():
            groups = connected_components(groups.toDF("a", "b").union(links))
        known = known.union(pairs)
        if 10 * links.count() <= pairs.count():
            break

    entries = columns_of_several_groups(entries.select("ngram", "size", "node", "place"), groups).checkpoint()
    last_pairs = drop_distant_pairs(pairs_between_groups(entries).join(known, ["a", "b"], "left_anti"), sets).checkpoint()
    groups = connected_components(groups.toDF("a", "b").union(count_overlaps(last_pairs, sets)))

    placed = everything.select("doc_id", "size", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", "size", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id")
    )


def document_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that are alike, directly or by way of others."""
    return similar_groups(read_table(spark, data_dir, "documents")).select("doc_id", F.col("size").cast("long").alias("n_shingles"), "component_id")
