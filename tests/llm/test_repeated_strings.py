"""Removal of repeated strings against a dictionary of all strings."""

import hashlib
import random

import numpy as np
import pytest

from quarry.llm import repeated_strings as rs


def first_owners(texts, length):
    owners = {}
    for text, document in texts:
        for i in range(len(text) - length + 1):
            owners[text[i : i + length]] = min(owners.get(text[i : i + length], rs.NO_ID), document)
    return owners


@pytest.mark.parametrize("block", [7, 50, 1 << 20])
def test_suffix_order_finds_first_documents(monkeypatch, block):
    monkeypatch.setattr(rs, "BLOCK", block)
    r = random.Random(block)
    for _ in range(20):
        pieces = [bytes(r.choice(b"abc\xc3\x00") for _ in range(r.randint(4, 13))) for _ in range(r.randint(1, 40))]
        documents = np.array([r.randint(0, 99) for _ in pieces])
        owners = first_owners(zip(pieces, documents), 4)
        found = rs.first_documents(pieces, documents, 4)
        for piece, row in zip(pieces, found.tolist()):
            expected = [owners[piece[i : i + 4]] for i in range(len(piece) - 3)]
            assert row == expected + [rs.NO_ID] * (len(row) - len(expected))


def test_suffixes_are_in_order_and_equal_ones_are_neighbours():
    pieces = [b"abcab", b"a\x00", b"bcabc", b"abc\x00"]
    piece, start, differs = rs.suffix_order(pieces, 3)
    found = [pieces[p][s : s + 3] for p, s in zip(piece.tolist(), start.tolist())]
    assert found == sorted(p[i : i + 3] for p in pieces for i in range(len(p) - 2))
    assert differs.tolist() == [True] + [a != b for a, b in zip(found, found[1:])]


def plain_result(rows):
    """Each row's figures by brute force; a missing id counts as the largest."""
    texts = [((t or "").encode(), rs.NO_ID if d is None else d) for d, t in rows]
    owners = first_owners(texts, 50)
    found = []
    for (doc_id, _), (text, document) in zip(rows, texts):
        covered = bytearray(len(text))
        for i in range(len(text) - 49):
            if owners[text[i : i + 50]] < document:
                covered[i : i + 50] = b"\1" * 50
        kept = bytes(b for b, c in zip(text, covered) if not c)
        n_spans = sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))
        found.append((doc_id, len(text), sum(covered), n_spans, hashlib.sha256(kept).hexdigest()))
    return sorted(found, key=str)


def made_up_rows():
    r = random.Random(5)
    words = ["".join(r.choice("aeiorst é") for _ in range(r.randint(2, 9))) for _ in range(300)]
    prose = lambda n: " ".join(r.choice(words) for _ in range(n))
    passage, line = prose(30), "A common line of more than fifty bytes, made up for the test."
    rows = [(i, prose(r.randint(1, 120))) for i in range(80)]
    rows += [(100 + i, prose(5) + passage + prose(5)) for i in range(10)]
    rows += [(200 + i, f"{prose(9)}\n{line}\n{prose(9)}") for i in range(40)]
    rows += [(300 + i, rows[3][1]) for i in range(5)] + [(306, rows[81][1][:-20] + "!")]
    rows += [(400, "a" * 3000), (401, "b" + "a" * 200), (402, "ab" * 400), (403, None), (404, ""), (405, "x" * 50), (406, "x" * 50), (407, "x" * 49), (408, "x" * 49)]
    return rows + [(None, passage), (None, passage), (105, passage), (105, passage), (81, None), (500, prose(20_000) + passage)]


@pytest.mark.parametrize("common_rows", [None, 15])
def test_repeats_equal_brute_force(spark, monkeypatch, common_rows):
    monkeypatch.setattr(rs, "PIECES_AT_ONCE", 60)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, key string, document int")
    found = rs.without_repeats(docs, digest=True, common_rows=common_rows)
    assert sorted(map(tuple, found.collect()), key=str) == plain_result(rows)


def test_kept_bytes_and_empty_table(spark):
    text = "Fifty bytes and a few more of a text, made up for the test."
    docs = spark.createDataFrame([(1, text), (2, "Before. " + text)], "doc_id long, text string")
    assert {r.doc_id: bytes(r.kept) for r in rs.without_repeats(docs).collect()} == {1: text.encode(), 2: b"Before. "}
    assert rs.without_repeats(docs.limit(0)).count() == 0
