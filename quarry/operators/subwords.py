"""Subword segmentation of single words by a supplied table: ranked merges, or word pieces."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package

WORD_END = "</w>"


def merge_word(word: str, ranks: Mapping[tuple[str, str], int]) -> list[str]:
    """Join neighbouring parts of ``word``, the pair of lowest rank first and all its occurrences
    from the left, until no pair is listed. The last part carries an end mark while merging."""
    parts = [*word[:-1], word[-1] + WORD_END]
    while len(parts) > 1:
        best = min(zip(parts, parts[1:]), key=lambda pair: ranks.get(pair, len(ranks)))
        if best not in ranks:
            break
        merged, k = [], 0
        while k < len(parts):
            if tuple(parts[k : k + 2]) == best:
                merged.append(parts[k] + parts[k + 1])
                k += 2
            else:
                merged.append(parts[k])
                k += 1
        parts = merged
    return [*parts[:-1], parts[-1].removesuffix(WORD_END)]


def match_pieces(word: str, first: frozenset[str], later: frozenset[str], unknown: str) -> list[str]:
    """The longest piece that fits, again and again: ``first`` at the beginning of the word,
    ``later`` after it. A word that comes to a dead end is ``unknown`` as a whole."""
    longest = max(map(len, first | later), default=0)
    parts, begin = [], 0
    while begin < len(word):
        known = later if begin else first
        end = next((e for e in range(min(len(word), begin + longest), begin, -1) if word[begin:e] in known), None)
        if end is None:
            return [unknown]
        parts.append(word[begin:end])
        begin = end
    return parts


def segment_subwords(tokens: DataFrame, table: Iterable[tuple[str, str]] | Iterable[str], kind: str = "merges", unknown: str = "<unk>") -> DataFrame:
    """``tokens`` with their ``token`` split: a row for each ``part`` of ``subword``.

    For ``merges``, ``table`` lists pairs by rank, and all parts of a word but the last end in
    ``@@``. For ``pieces`` it lists word pieces, and those that go on a word begin with ``##``,
    in the table and in the result. Each distinct word is split once. Empty and missing tokens
    have no parts.
    """
    ship_package(tokens.sparkSession)
    if kind == "merges":
        ranks: dict[tuple[str, str], int] = {}
        for pair in table:
            ranks.setdefault(tuple(pair), len(ranks))

        def split(word: str) -> list[str]:
            parts = merge_word(word, ranks)
            return [*(f"{p}@@" for p in parts[:-1]), parts[-1]]

    elif kind == "pieces":
        pieces = list(table)
        first = frozenset(p for p in pieces if not p.startswith("##"))
        later = frozenset(p[2:] for p in pieces if p.startswith("##"))

        def split(word: str) -> list[str]:
            return [f"##{p}" if i else p for i, p in enumerate(match_pieces(word, first, later, unknown))]

    else:
        raise ValueError("kind is either merges or pieces")

    def split_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = pa.array([split(w) for w in batch.column("token").to_pylist()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("token"), parts], ["token", "_parts"])

    words = tokens.where(F.length("token") > 0).select("token").distinct().mapInArrow(split_all, "token string, _parts array<string>")
    return tokens.join(words, "token").select(*tokens.columns, F.posexplode("_parts").alias("part", "subword"))
