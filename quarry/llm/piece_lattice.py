"""SentencePiece encoding and decoding by matching pieces against a suffix array.

The new segments of a batch of texts are laid out one after the other and their suffixes are
sorted. A binary search then finds all places where a piece occurs at once. Each place is an
edge of a lattice; relaxing the edges in order of their end gives the one path that the
model's merges would have taken.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.features import slices, small_batches
from quarry.session import ship_package
from quarry.sources.tables import read_table

MARK = "▁"
#: Text parts where words, numbers, signs and line feeds meet: no piece reaches across.
SEGMENT = re.compile(rf"{MARK}*(?:[^\W\d_²]+|\d+|(?:[^\w{MARK}\n]|[_²])+)|\n|{MARK}+")
BLOCK_CHARS = 100_000
#: Segments, and pairs of parts, that a worker remembers; beyond that it starts anew.
MAX_SEGMENTS = 300_000


class PieceModel:
    """Vocabulary of a byte-pair SentencePiece model with byte fallback.

    Only models that take text as it is, put a blank in front, and have no piece that reaches
    across the segments above are supported; others are refused.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        everything = [(model.id_to_piece(i), i) for i in range(model.vocab_size())]
        usable = [(p, i) for p, i in everything if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        if across := [p for p, _ in usable if len(SEGMENT.findall(p)) != 1]:
            raise ValueError(f"pieces of this model reach across segments: {across[:5]}")
        self.ids = dict(usable)
        self.score = {i: model.get_score(i) for _, i in usable}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.names = sorted(self.ids)
        self.sizes = [len(p) for p in self.names]
        self.packed = [array("I", [self.ids[p]]).tobytes() for p in self.names]
        self.pieces, self.lengths = np.array(self.names, np.str_), np.array(self.sizes)
        longest = max(self.sizes)
        self.above = np.array([p.ljust(longest, "\U0010ffff") for p in self.names])
        self.letters = np.array([ord(p) for p in self.names if len(p) == 1], np.uint32)
        self.output = [b""] * model.vocab_size()
        for p, i in usable:
            self.output[i] = p.replace(MARK, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.output[i] = bytes([b])
        self.follows: dict[int, bool] = {}

    def merge(self, text: str) -> list[str]:
        """Merge neighbours of a short text, best score first and leftmost among equals."""
        parts = list(text)
        while True:
            best, at = None, -1
            for k in range(len(parts) - 1):
                found = self.ids.get(parts[k] + parts[k + 1])
                if found is not None and (best is None or self.score[found] > best):
                    best, at = self.score[found], k
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def part(self, number: int) -> str:
        """The text of a part: a piece, or a character that is not one."""
        return self.names[number] if number < len(self.names) else chr(number - len(self.names))

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging two parts together leaves just these two; -1 is the beginning."""
        before = self.part(left) if left >= 0 else ""
        return self.merge(before + self.part(right)) == ([before] if before else []) + [self.part(right)]

    def edges(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and number of every part that occurs in ``text``, sorted by end."""
        width = self.pieces.dtype.itemsize // 4
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        padded = np.concatenate([chars, np.zeros(width, np.uint32)])
        suffixes = np.lib.stride_tricks.sliding_window_view(padded, width)[: len(chars)]
        suffixes = np.ascontiguousarray(suffixes).view(f"<U{width}").ravel()
        order = np.argsort(suffixes)
        ordered = suffixes[order]
        first = np.searchsorted(ordered, self.pieces)
        counts = np.searchsorted(ordered, self.above, "right") - first
        piece = np.repeat(np.arange(len(self.pieces)), counts)
        start = order[np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        other = np.flatnonzero(~np.isin(chars, self.letters))
        start, piece = np.concatenate([start, other]), np.concatenate([piece, len(self.pieces) + chars[other].astype(np.int64)])
        end = start + np.concatenate([self.lengths[piece[: len(piece) - len(other)]], np.ones(len(other), np.int64)])
        by_end = np.argsort(end, kind="stable")
        return start[by_end], end[by_end], piece[by_end]

    def encode_segments(self, segments: list[str]) -> list[bytes]:
        """Packed 32-bit ids of each segment.

        ``last`` holds, for each place, the part that ends there when the segment is merged up
        to that place. Only one part can: it has to follow the one before it without merging.
        """
        text = "\0".join(segments)
        last: list[int | None] = [None] * (len(text) + 1)
        ends = np.cumsum([len(s) + 1 for s in segments]) - 1
        begins = [0, *(ends[:-1] + 1).tolist()]
        for begin in begins:
            last[begin] = -1
        follows, wide = self.follows, 1 << 22
        for start, end, part in zip(*(x.tolist() for x in self.edges(text))):
            if last[end] is None and (before := last[start]) is not None:
                known = follows.get(before * wide + part)
                if known is None:
                    known = follows[before * wide + part] = self.may_follow(before, part)
                if known:
                    last[end] = part
        encoded = []
        for begin, end in zip(begins, ends.tolist()):
            path = []
            while end > begin:
                path.append(last[end])
                end -= self.sizes[last[end]] if last[end] < len(self.sizes) else 1
            path.reverse()
            encoded.append(b"".join([self.packed[p] if p < len(self.packed) else self.packed_bytes(p) for p in path]))
        return encoded

    def packed_bytes(self, number: int) -> bytes:
        """Packed ids of the byte pieces of a character outside the vocabulary."""
        return array("I", [self.byte_ids[b] for b in self.part(number).encode()]).tobytes()

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the blank that encoding put in front."""
        return b"".join(map(self.output.__getitem__, ids))[1:].decode(errors="replace")


@functools.lru_cache(maxsize=1)
def load_model(model_file: str) -> tuple[PieceModel, dict[str, bytes]]:
    """The model, and the segments encoded so far in this worker."""
    return PieceModel(model_file), {}


def encode_texts(texts: list[str], model: PieceModel, known: dict[str, bytes]) -> list[bytes]:
    """Packed ids of each text; ``known`` keeps the segments for later batches."""
    if len(known) > MAX_SEGMENTS:
        known.clear()
    if len(model.follows) > MAX_SEGMENTS:
        model.follows.clear()
    parted = [SEGMENT.findall((MARK + t).replace(" ", MARK)) if t else [] for t in texts]
    fresh = list(dict.fromkeys(s for parts in parted for s in parts if s not in known))
    block, size = [], 0
    for segment in [*fresh, None]:
        if block and (segment is None or size + len(segment) > BLOCK_CHARS):
            known.update(zip(block, model.encode_segments(block)))
            block, size = [], 0
        if segment is not None:
            block.append(segment)
            size += len(segment) + 1
    return [b"".join(map(known.__getitem__, parts)) for parts in parted]


def _encode(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    model, known = load_model(model_file)
    for batch in slices(batches, max_bytes=1 << 19):
        packed = encode_texts([t or "" for t in batch.column("text").to_pylist()], model, known)
        ends = np.cumsum([0, *(len(x) // 4 for x in packed)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(ends)), ids], ["doc_id", "n_pieces", "pieces"])


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Piece ids of each row's whole text: ``doc_id``, ``n_pieces`` and ``pieces``.

    NULL and empty texts have no pieces. Characters outside the vocabulary become byte pieces.
    """
    ship_package(docs.sparkSession)
    small_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(functools.partial(_encode, model_file=model_file), "doc_id long, n_pieces int, pieces array<int>")


def _decode(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    model, _ = load_model(model_file)
    for batch in batches:
        pieces = batch.column("pieces")
        ids, ends = pieces.values.to_numpy(), pieces.offsets.to_pylist()
        texts = [model.decode(ids[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """The rows of :func:`encode` with the ``text`` that their pieces spell."""
    ship_package(encoded.sparkSession)
    small_batches(encoded.sparkSession)
    return encoded.select("doc_id", "n_pieces", "pieces").mapInArrow(
        functools.partial(_decode, model_file=model_file), "doc_id long, n_pieces int, pieces array<int>, text string"
    )


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode ``docs`` and spell the pieces out again, so that readers can compare the texts."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ship_package(docs.sparkSession)
    small_batches(docs.sparkSession)
    # Both steps run in one worker, which so holds one model.
    both = lambda batches: _decode(_encode(batches, model_file), model_file)
    return docs.select("doc_id", "text").mapInArrow(both, "doc_id long, n_pieces int, pieces array<int>, text string")


def document_pieces_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces and decoded text of all documents."""
    return encode_and_decode(read_table(spark, data_dir, "documents"))
