"""Alignment of two tokenizers over the same texts, by products of sparse incidence matrices.

A token covers bytes. The matrix of first tokens by bytes times that of bytes by second tokens
has an entry wherever two tokens overlap; the same product over groups (the stretches between
offsets where both tokenizers end a token) links all tokens of a group.

Both tokenizers cut a text before a single blank between other characters. Such stretches are
aligned once in each worker, however often they occur.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.features import slices, small_batches
from quarry.session import shared_folder, ship_package
from quarry.sources.tables import read_table

#: A blank with another character on both sides: no token of either kind reaches across.
CUT = re.compile(r"(?<=[^ ]) (?=[^ ])")
#: How much a worker remembers: the characters of its stretches, and this for each one's alignment.
MAX_SIZE, ALIGNMENT_SIZE = 18 << 20, 100
ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, link_a array<int>, link_b array<int>"


class Csr(NamedTuple):
    """A sparse 0/1 matrix by rows: ``columns[starts[i]:starts[i + 1]]`` belong to row ``i``."""

    starts: np.ndarray
    columns: np.ndarray


def incidence(owner: np.ndarray, n_rows: int) -> Csr:
    """Rows by items, where item ``k`` lies in row ``owner[k]``; ``owner`` ascends."""
    return Csr(np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n_rows))]), np.arange(len(owner)))


def membership(owner: np.ndarray) -> Csr:
    """Items by rows: the transpose of :func:`incidence`."""
    return Csr(np.arange(len(owner) + 1), owner)


def product(left: Csr, right: Csr) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each entry of ``left`` times ``right``, row by row.

    Every entry of a left row calls up one right row; columns that come up repeatedly in the
    same row are merged.
    """
    sizes = right.starts[left.columns + 1] - right.starts[left.columns]
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes)
    columns = right.columns[np.arange(sizes.sum()) + np.repeat(right.starts[left.columns] - np.cumsum(sizes) + sizes, sizes)]
    if len(rows) and not np.all((np.diff(rows) > 0) | (np.diff(columns) >= 0)):
        order = np.lexsort((columns, rows))
        rows, columns = rows[order], columns[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (np.diff(rows) != 0) | (np.diff(columns) != 0)
    return rows[fresh], columns[fresh]


def group_of(ends: np.ndarray, other_ends: np.ndarray) -> np.ndarray:
    """For each token its group: the number of shared ends before its own end."""
    return np.searchsorted(np.intersect1d(ends, other_ends, assume_unique=True), ends)


def overlap_links(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of tokens that share a byte, for tokens given by their ascending end offsets."""
    byte_a = np.repeat(np.arange(len(ends_a)), np.diff(ends_a, prepend=0))
    byte_b = np.repeat(np.arange(len(ends_b)), np.diff(ends_b, prepend=0))
    return product(incidence(byte_a, len(ends_a)), membership(byte_b))


def group_links(ids_a: np.ndarray, in_a: np.ndarray, ids_b: np.ndarray, in_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of both kinds that share a group, and that group; each pair once for a group.

    ``in_a`` and ``in_b`` give each token's group. An id that a group repeats counts once, so
    the links of a long run of one character stay few.
    """
    kinds_a, kinds_b = np.unique(in_a << 32 | ids_a), np.unique(in_b << 32 | ids_b)
    n_groups = int(in_a[-1]) + 1 if len(in_a) else 0
    at_a, at_b = product(membership(kinds_a >> 32), incidence(kinds_b >> 32, n_groups))
    return kinds_a[at_a] & 0xFFFFFFFF, kinds_b[at_b] & 0xFFFFFFFF, kinds_a[at_a] >> 32


class TokenizerPair:
    """A byte-level tokenizer (A) and a SentencePiece model (B), with the bytes of each token."""

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_file)
        # A's vocabulary writes every byte as one character.
        vocabulary = self.a.get_vocab()
        self.size_a = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.size_a[list(vocabulary.values())] = list(map(len, vocabulary))
        self.bytes_b = [
            bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.b.vocab_size())
        ]
        self.size_b = np.array(list(map(len, self.bytes_b)))

    def tokens(self, stretches: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both kinds for each stretch, a blank in front; none where bytes get lost."""
        spaced = [" " + s for s in stretches]
        found_a = [e.ids for e in self.a.encode_batch(spaced, add_special_tokens=False)]
        found_b = self.b.encode(stretches, num_threads=1)
        if b"".join([self.bytes_b[i] for ids in found_b for i in ids]) != "".join(spaced).encode():
            for k, text in enumerate(spaced):
                if b"".join([self.bytes_b[i] for i in found_b[k]]) != text.encode():
                    found_a[k], found_b[k] = [], []
        return found_a, found_b


class Stretches(dict):
    """Numbers stretches of text and keeps the alignment of each.

    ``figures`` holds a row for each stretch: tokens of both kinds, groups and links. The links
    of stretch ``n`` lie in ``links`` from ``first_link[n]`` on, A's id in the upper half.
    """

    def __init__(self, tokenizers: TokenizerPair, by_group: bool = False):
        self.tokenizers, self.by_group = tokenizers, by_group
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.fresh: list[str] = []
        self.groups: list[str] = []
        self.figures, self.first_link, self.links = np.zeros((0, 4), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.size = 0

    def __missing__(self, stretch: str) -> int:
        number = self[stretch] = len(self)
        self.fresh.append(stretch)
        self.size += len(stretch) + ALIGNMENT_SIZE
        return number

    def look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all stretches, text after text, and how many each text has."""
        if self.size > MAX_SIZE:
            self.forget()
        numbers = [list(map(self.__getitem__, CUT.split(t) if "  " in t or t[0] == " " or t[-1] == " " else t.split(" "))) for t in texts]
        if self.fresh:
            self._align(self.fresh)
            self.fresh = []
        lengths = np.fromiter(map(len, numbers), np.int64, len(numbers))
        return np.fromiter((n for text in numbers for n in text), np.int64, int(lengths.sum())), lengths

    def _align(self, stretches: list[str]) -> None:
        tokens_a, tokens_b = self.tokenizers.tokens(stretches)
        n = len(stretches)
        sizes_a, sizes_b = np.array(list(map(len, tokens_a))), np.array(list(map(len, tokens_b)))
        ids_a = np.array([i for ids in tokens_a for i in ids], np.int64)
        ids_b = np.array([i for ids in tokens_b for i in ids], np.int64)
        ends_a, ends_b = np.cumsum(self.tokenizers.size_a[ids_a]), np.cumsum(self.tokenizers.size_b[ids_b])
        owner = np.repeat(np.arange(n), sizes_a)
        in_a, in_b = group_of(ends_a, ends_b), group_of(ends_b, ends_a)
        first = np.flatnonzero(np.diff(in_a, prepend=-1))
        n_groups = np.bincount(owner[first], minlength=n)
        if self.by_group:
            linked_a, linked_b, group = group_links(ids_a, in_a, ids_b, in_b)
            n_links = np.bincount(owner[first][group], minlength=n)
        else:
            at_a, at_b = overlap_links(ends_a, ends_b)
            linked_a, linked_b = ids_a[at_a], ids_b[at_b]
            n_links = np.bincount(owner[at_a], minlength=n)
        self.figures = np.concatenate([self.figures, np.stack([sizes_a, sizes_b, n_groups, n_links], axis=1)])
        self.first_link = np.concatenate([self.first_link, len(self.links) + np.cumsum(n_links) - n_links])
        self.links = np.concatenate([self.links, linked_a << 32 | linked_b])
        self.groups.extend(group_texts(ids_a, in_a, ids_b, in_b, n_groups))


def group_texts(ids_a: np.ndarray, in_a: np.ndarray, ids_b: np.ndarray, in_b: np.ndarray, n_groups: np.ndarray) -> Iterator[str]:
    """``a1,a2|b1;a3|b2`` for each stretch: a group's ids of both kinds, groups in order."""
    sides = []
    for ids, group in ((ids_a, in_a), (ids_b, in_b)):
        names = list(map(str, ids.tolist()))
        begins = [*np.flatnonzero(np.diff(group, prepend=-1)).tolist(), len(names)]
        sides.append([names[x] if y == x + 1 else ",".join(names[x:y]) for x, y in zip(begins, begins[1:])])
    groups = [f"{a}|{b}" for a, b in zip(*sides)]
    end = 0
    for n in n_groups.tolist():
        yield ";".join(groups[end : end + n])
        end += n


@functools.lru_cache(maxsize=1)
def known_stretches(byte_file: str, piece_file: str, by_group: bool) -> Stretches:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Stretches(TokenizerPair(byte_file, piece_file), by_group)


def _align(batches: Iterator[pa.RecordBatch], files: tuple[str, str], by_group: bool) -> Iterator[pa.RecordBatch]:
    known = known_stretches(*files, by_group)
    row = TaskContext.get().partitionId() << 40
    for batch in slices(batches, max_bytes=1 << 20):
        texts = batch.column("text").to_pylist()
        filled = [i for i, t in enumerate(texts) if t]
        figures, groups, links = np.zeros((len(texts), 4), np.int64), [""] * len(texts), np.zeros(0, np.int64)
        if filled:
            numbers, lengths = known.look_up([texts[i] for i in filled])
            ends = np.cumsum(lengths)
            whole = np.minimum.reduceat(known.figures[numbers, 0], ends - lengths) > 0
            figures[filled] = np.add.reduceat(known.figures[numbers], ends - lengths) * whole[:, None]
            listed = numbers.tolist()
            for i, begin, end, keep in zip(filled, (ends - lengths).tolist(), ends.tolist(), whole.tolist()):
                if keep:
                    groups[i] = ";".join(map(known.groups.__getitem__, listed[begin:end]))
            numbers = numbers[np.repeat(whole, lengths)]
            sizes = known.figures[numbers, 3]
            links = known.links[np.arange(sizes.sum()) + np.repeat(known.first_link[numbers] - np.cumsum(sizes) + sizes, sizes)]
        offsets = pa.array(np.concatenate([[0], np.cumsum(figures[:, 3])]).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(row + np.arange(len(texts))),
                batch.column("doc_id"),
                *map(pa.array, figures.T),
                pa.array(groups, pa.string()),
                pa.ListArray.from_arrays(offsets, pa.array((links >> 32).astype(np.int32))),
                pa.ListArray.from_arrays(offsets, pa.array((links & 0xFFFFFFFF).astype(np.int32))),
            ],
            ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "link_a", "link_b"],
        )
        row += len(texts)


def align(docs: DataFrame, byte_file: str, piece_file: str, by_group: bool = False) -> DataFrame:
    """Align the tokens of both kinds over each row's whole text, a blank put in front.

    Gives the numbers of tokens, groups and links, the groups' ids as text, and the two ids of
    each link: tokens that overlap or, with ``by_group``, ids that share a group. ``row`` tells rows apart that share a ``doc_id``; it is only stable once written.
    NULL and empty texts, and texts that either kind does not give back byte for byte, have no
    tokens. Special tokens inside a text are plain text. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    small_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(functools.partial(_align, files=(byte_file, piece_file), by_group=by_group), ALIGNED)


def _codes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All links of a batch as A's id in the upper half and B's in the lower, and the row of each."""
    a, b = batch.column("link_a"), batch.column("link_b")
    owner = np.repeat(np.arange(len(a)), np.diff(a.offsets.to_numpy()))
    return a.flatten().to_numpy().astype(np.int64) << 32 | b.flatten().to_numpy(), owner


def _count(batches: Iterator[pa.RecordBatch], at_once: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    # Workers that aligned texts before go on with this step, which needs none of that.
    known_stretches.cache_clear()
    waiting, size = [], 0
    for batch in batches:
        waiting.append(_codes(batch)[0])
        size += len(waiting[-1])
        if size >= at_once:
            yield _totals(waiting)
            waiting, size = [], 0
    if waiting:
        yield _totals(waiting)


def _totals(codes: list[np.ndarray]) -> pa.RecordBatch:
    pairs, links = np.unique(np.concatenate(codes), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(links)], ["pair", "links"])


def count_links(aligned: DataFrame) -> DataFrame:
    """How many links over all rows join each pair of ids: ``pair`` (A's id times 2^32 plus B's), ``links``."""
    return aligned.select("link_a", "link_b").mapInArrow(_count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))


def _rate(batches: Iterator[pa.RecordBatch], tables: Broadcast) -> Iterator[pa.RecordBatch]:
    pairs, counts, best = tables.value
    for batch in batches:
        found, owner = _codes(batch)
        n = batch.num_rows
        at = np.searchsorted(pairs, found)
        at[at == len(pairs)] = 0
        listed = pairs[at] == found if len(pairs) else np.zeros(len(found), bool)
        count = np.where(listed, counts[at], 0) if len(pairs) else np.zeros(len(found), np.int64)
        top = listed & (count == best[found & 0xFFFFFFFF])
        sums = np.concatenate([[0], np.cumsum(count)])
        ends = np.cumsum(np.bincount(owner, minlength=n))
        begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        others = np.cumsum(np.bincount(owner[~listed], minlength=n))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row"),
                pa.array(np.bincount(owner[top], minlength=n)),
                pa.array(sums[ends] - sums[begins]),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], others]).astype(np.int32)), pa.array(found[~listed])),
            ],
            ["row", "n_best", "count_sum", "rare"],
        )


def rate_links(aligned: DataFrame, listed: int = 500_000) -> DataFrame:
    """``row`` with ``n_best``, its links whose pair is the most frequent of the B id (ties
    included), and ``count_sum``, the frequencies of its links' pairs added up.

    ``aligned`` has to be a written table. The ``listed`` most frequent pairs go to all workers;
    the few links of rarer pairs are joined to the table of all pairs.
    """
    spark = aligned.sparkSession
    path = shared_folder(spark, "link-counts")
    count_links(aligned).write.parquet(path)
    counts = spark.read.parquet(path)
    b_id = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    # Both tables are bounded: by the number of listed pairs and by the vocabulary.
    frequent = counts.orderBy(F.desc("links"), "pair").limit(listed).toArrow().sort_by("pair")
    tops = counts.groupBy(b_id.alias("b")).agg(F.max("links").alias("top"))
    top_rows = tops.toArrow()
    best = np.zeros(1 + max(top_rows.column("b").to_pylist(), default=0), np.int64)
    best[top_rows.column("b").to_numpy()] = top_rows.column("top").to_numpy()
    tables = spark.sparkContext.broadcast((frequent.column("pair").to_numpy(), frequent.column("links").to_numpy(), best))
    rated = aligned.select("row", "link_a", "link_b").mapInArrow(
        functools.partial(_rate, tables=tables), "row long, n_best long, count_sum long, rare array<long>"
    )
    path = shared_folder(spark, "rated-links")
    rated.write.parquet(path)
    rated = spark.read.parquet(path)
    rare = (
        rated.select("row", F.explode("rare").alias("pair"))
        .join(counts, "pair")
        .withColumn("b", b_id)
        .join(tops, "b")
        .groupBy("row")
        .agg(F.count_if(F.col("links") == F.col("top")).alias("more_best"), F.sum("links").alias("more_count"))
    )
    return rated.join(rare, "row", "left").select(
        "row",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"),
    )


def document_alignment_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align all documents and rate their links; the groups' ids are returned as a checksum."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    path = shared_folder(spark, "aligned")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "link_a", "link_b").write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)
    return aligned.drop("link_a", "link_b").join(rate_links(aligned), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
