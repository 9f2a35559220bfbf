"""Shared parts of the text classifiers: figures per distinct word, and training samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = 32


def small_batches(spark: SparkSession, max_bytes: str = "4m") -> None:
    """Hand rows to Python workers in batches of ``max_bytes``, from now on in this session.

    Spark's own limit of 64 MB holds for each task twice, in the JVM and in the worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", max_bytes)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts in each hold ``max_bytes`` together, or are a single one.

    Work on words takes many times a text's own memory; this bounds it for long texts.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64))
        begin = 0
        while begin < len(ends):
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


class _Numbers(dict):
    """Numbers words in the order in which they first come up, and lists the new ones."""

    def __init__(self):
        self.fresh: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.fresh.append(word)
        return number


class WordTable:
    """One row of figures for each distinct word, computed when the word first comes up.

    It holds about ``max_words`` words and starts anew beyond that, which bounds memory and
    changes no result.
    """

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], width: int, max_words: int = 400_000):
        self.compute, self.max_words = compute, max_words
        self.numbers = _Numbers()
        self.rows = np.zeros((1024, width), np.float32)

    def look_up(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The words of all texts, one after the other, as row numbers, and each text's length."""
        if len(self.numbers) > self.max_words:
            self.numbers = _Numbers()
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        found = np.fromiter((n for words in texts for n in map(self.numbers.__getitem__, words)), np.int32, int(lengths.sum()))
        if fresh := self.numbers.fresh:
            total = len(self.numbers)
            if total > len(self.rows):
                self.rows = np.concatenate([self.rows, np.zeros((max(total, len(self.rows)), self.rows.shape[1]), np.float32)])
            for i in range(0, len(fresh), 50_000):
                part = fresh[i : i + 50_000]
                begin = total - len(fresh) + i
                self.rows[begin : begin + len(part)] = self.compute(part)
            self.numbers.fresh = []
        return found, lengths


def word_grams(words: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """All one- to three-byte sequences of ``words``, a blank marking each end of a word.

    Returns each sequence's word (as an index) and its hash bucket.
    """
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    blank = text == SPACE
    word = np.cumsum(blank) - 1
    one = np.flatnonzero(~blank)
    two = np.flatnonzero(~(blank[:-1] & blank[1:]))
    three = np.flatnonzero(~blank[1:-1])
    codes = np.concatenate([text[one], text[two] << 8 | text[two + 1] | 1 << 24, text[three] << 16 | text[three + 1] << 8 | text[three + 2] | 2 << 24])
    hashed = (codes * np.uint32(2654435761)) >> np.uint32(7)
    return word[np.concatenate([one, two, three])], (hashed % np.uint32(buckets)).astype(np.int64)


def sum_by_word(words: list[bytes], weights: np.ndarray) -> np.ndarray:
    """For each word the summed ``weights`` rows of its sequences, and last their count."""
    word, bucket = word_grams(words, len(weights))
    sums = [np.bincount(word, column[bucket], len(words)) for column in weights.T]
    return np.stack([*sums, np.bincount(word, minlength=len(words))], axis=1)


def labelled_sample(rows: DataFrame, label: str, per_label: int, seed: int = 3) -> DataFrame:
    """About ``per_label`` random rows for each value of ``label``; all rows of rarer ones."""
    counts = {r[0]: r[1] for r in rows.groupBy(label).agg(F.count("*")).collect()}
    if not counts:
        return rows
    return rows.sampleBy(label, {k: min(1.0, per_label / n) for k, n in counts.items()}, seed).limit(2 * per_label * len(counts))
