"""A positional inverted index over documents, and the search for benchmark text in it.

The index is parted by documents. A segment holds some documents and, for every word in them,
the sorted list of its positions. A phrase is found by taking the positions of its rarest word,
shifted to where the phrase would start, and intersecting them with the shifted lists of the
others. As every segment is searched alone, a word that all documents use makes no task longer.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.features import WordHashes
from quarry.session import shared_folder, ship_package
from quarry.sources.tables import read_table

#: Lower-cases A-Z and turns all other ASCII characters but digits and letters into blanks.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
#: Free positions between documents, so that no phrase reaches from one into the next.
GAP = 64
MAX_TERMS = 500_000
SEGMENT_SCHEMA = "segment long, doc_ids array<long>, begins array<int>, words array<int>, terms binary, offsets binary, positions binary"
MATCH = pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("length", pa.int32())])
RESULT_SCHEMA = "segment long, row int, doc_id long, n_words long, matches array<struct<item_id: long, start: int, length: int>>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def _segment(number: int, doc_ids: list, docs: list[list[bytes]], hashes: dict) -> pa.RecordBatch:
    lengths = np.fromiter(map(len, docs), np.int64, len(docs))
    begins = np.cumsum(lengths + GAP) - lengths - GAP
    terms = np.fromiter((h for words in docs for h in map(hashes.__getitem__, words)), np.uint64, int(lengths.sum()))
    positions = (np.arange(len(terms)) + np.repeat(begins - np.cumsum(lengths) + lengths, lengths)).astype(np.int32)
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    first = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])) if len(terms) else np.zeros(0, np.int64)
    columns = [
        pa.array([number]), pa.array([doc_ids], pa.list_(pa.int64())), pa.array([begins.astype(np.int32)]), pa.array([lengths.astype(np.int32)]),
        *(pa.array([x.tobytes()], pa.binary()) for x in (terms[first], np.append(first, len(terms)).astype(np.int32), positions[order])),
    ]
    return pa.RecordBatch.from_arrays(columns, ["segment", "doc_ids", "begins", "words", "terms", "offsets", "positions"])


def _index(batches: Iterator[pa.RecordBatch], segment_words: int) -> Iterator[pa.RecordBatch]:
    number, doc_ids, docs, size, hashes = TaskContext.get().partitionId() << 32, [], [], 0, WordHashes()
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
            words = words_of(text.as_py())
            doc_ids.append(doc_id)
            docs.append(words)
            size += len(words) + GAP
            if size >= segment_words:
                yield _segment(number, doc_ids, docs, hashes)
                number, doc_ids, docs, size = number + 1, [], [], 0
                if len(hashes) > MAX_TERMS:
                    hashes.clear()
    if docs:
        yield _segment(number, doc_ids, docs, hashes)


def write_index(docs: DataFrame, path: str, segment_words: int = 500_000) -> DataFrame:
    """Index the whole texts of ``docs`` (``doc_id``, ``text``) below ``path``; returns the index.

    Every row has its place, also one with a NULL or empty text or a repeated ``doc_id``.
    """
    ship_package(docs.sparkSession)
    docs.select("doc_id", "text").mapInArrow(functools.partial(_index, segment_words=segment_words), SEGMENT_SCHEMA).write.parquet(path)
    return docs.sparkSession.read.schema(SEGMENT_SCHEMA).parquet(path)


class Phrases:
    """The distinct phrases of a set of items: their windows of ``window`` words."""

    def __init__(self, items: list[tuple[int | None, bytes | None]], window: int):
        found: dict[tuple[int, ...], set] = {}
        hashes = WordHashes()
        for item_id, text in items:
            words = [hashes[w] for w in words_of(text)]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                found.setdefault(tuple(words[i : i + window]), set()).add(item_id)
        self.terms, flat = np.unique(np.array([t for phrase in found for t in phrase], np.uint64), return_inverse=True)
        self.lengths = np.array([len(p) for p in found], np.int64)
        self.words = np.split(flat, np.cumsum(self.lengths)[:-1]) if found else []
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.flat, self.items = flat, list(found.values())


def _find(phrases: Phrases, terms: np.ndarray, offsets: np.ndarray, positions: np.ndarray, slop: int) -> Iterator[tuple[int, np.ndarray]]:
    """Phrases that occur, with the positions where they start."""
    if not len(terms) or not len(phrases.terms):
        return
    at = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    frequency = np.where(terms[at] == phrases.terms, offsets[at + 1] - offsets[at], 0)
    for k in np.flatnonzero(np.minimum.reduceat(frequency[phrases.flat], phrases.begins)):
        words = phrases.words[k]
        rarest_first = np.argsort(frequency[words], kind="stable")
        starts = None
        for i in rarest_first:
            term = at[words[i]]
            shifted = positions[offsets[term] : offsets[term + 1]] - np.int32(i)
            if starts is None:
                starts = shifted
                continue
            after = np.searchsorted(shifted, starts)
            near = np.abs(shifted[np.minimum(after, len(shifted) - 1)] - starts) <= slop
            if slop:
                near |= np.abs(shifted[np.maximum(after - 1, 0)] - starts) <= slop
            starts = starts[near]
            if not len(starts):
                break
        if len(starts):
            yield k, starts


def _search(batches: Iterator[pa.RecordBatch], phrases: Phrases, slop: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment in batch.to_pylist():
            terms, offsets, positions = (np.frombuffer(segment[c], t) for c, t in (("terms", np.uint64), ("offsets", np.int32), ("positions", np.int32)))
            found = [(item, starts, phrases.lengths[k]) for k, starts in _find(phrases, terms, offsets, positions, slop) for item in phrases.items[k]]
            begins, words = np.array(segment["begins"], np.int64), np.array(segment["words"], np.int64)
            sizes = [len(starts) for _, starts, _ in found]
            start = np.concatenate([starts for _, starts, _ in found]).astype(np.int64) if found else np.zeros(0, np.int64)
            end = start + np.repeat([n for _, _, n in found], sizes).astype(np.int64)
            item = np.repeat(np.arange(len(found)), sizes)
            names = {x: i for i, x in enumerate(dict.fromkeys(x for x, _, _ in found))}
            item = np.array([names[x] for x, _, _ in found], np.int64)[item] if found else item
            row = np.searchsorted(begins, start + slop, "right") - 1
            start, end = np.maximum(start, begins[row]), np.minimum(end, begins[row] + words[row])
            # Windows of one item that touch each other become a single match.
            order = np.lexsort((start, item, row))
            row, item, start, end = row[order], item[order], start[order], end[order]
            same = (row[1:] == row[:-1]) & (item[1:] == item[:-1])
            # The furthest end so far: a short phrase may lie within a longer one of its item.
            lift = np.concatenate([[0], np.cumsum(~same)])[: len(row)] << 32
            end = np.maximum.accumulate(end + lift) - lift
            joined = same & (start[1:] <= end[:-1])
            first = np.flatnonzero(np.concatenate([[True], ~joined])) if len(row) else np.zeros(0, np.int64)
            end = end[np.append(first[1:], len(row)) - 1] if len(row) else end
            row, item, start = row[first], item[first], start[first]
            labels = pa.array(list(names) or [None], pa.int64()).take(pa.array(item))
            matches = pa.StructArray.from_arrays([labels, pa.array((start - begins[row]).astype(np.int32)), pa.array((end - start).astype(np.int32))], fields=list(MATCH))
            count = len(begins)
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(count + 1)).astype(np.int32)), matches)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(count, segment["segment"], np.int64)), pa.array(np.arange(count, dtype=np.int32)), pa.array(segment["doc_ids"], pa.int64()), pa.array(words), lists],
                ["segment", "row", "doc_id", "n_words", "matches"],
            )


def find_phrases(index: DataFrame, items: DataFrame, window: int = 13, slop: int = 0, block_bytes: int = 32 << 20) -> DataFrame:
    """Where text of ``items`` (``item_id``, ``text``) occurs in the documents of ``index``.

    An item is looked for as each run of ``window`` words; one of fewer words as a whole. With
    ``slop`` the words may stand up to so many places from where the phrase has them. Returns
    every indexed row with its ``matches``: item, first word and number of words. Items are
    sent to the tasks in blocks of ``block_bytes``; more blocks take more passes over the index.
    """
    if window + slop > GAP:
        raise ValueError(f"window and slop may come to {GAP} words at most")
    ship_package(index.sparkSession)
    items = items.select("item_id", F.col("text").cast("binary").alias("text"))
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes))
    results = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct()
        phrases = Phrases([(r.item_id, bytes(r.text) if r.text is not None else None) for r in part.collect()], window)
        results.append(index.mapInArrow(functools.partial(_search, phrases=phrases, slop=slop), RESULT_SCHEMA))
    if blocks == 1:
        return results[0]
    everything = functools.reduce(DataFrame.union, results)
    return everything.groupBy("segment", "row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches")
    )


def covered_words():
    """Number of a document's words that lie in any of its ``matches``."""
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["length"]).alias("end"))))
    step = lambda a, s: F.struct(
        F.greatest(a["end"], s["end"]).alias("end"), (a["words"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).alias("words")
    )
    return F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")), step, lambda a: a["words"].cast("long"))


def contamination(found: DataFrame) -> DataFrame:
    """Per row of :func:`find_phrases`, the words hit, the items found, and a verdict.

    A document is contaminated when at least a twentieth of its words lie in benchmark phrases.
    """
    items = F.array_sort(F.array_distinct(F.transform(F.filter("matches", lambda m: m["item_id"].isNotNull()), lambda m: m["item_id"].cast("string"))))
    return found.select("doc_id", "n_words", covered_words().alias("n_hit"), items.alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def benchmark_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Index ``docs``, look for ``benchmark`` in them and judge every row."""
    index = write_index(docs, shared_folder(docs.sparkSession, "phrases"))
    return contamination(find_phrases(index, benchmark))


def document_contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents against all benchmark items."""
    return benchmark_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
