"""English tokens, prose from tokens, and subwords."""

from __future__ import annotations

import os

import pytest

from quarry.operators.subwords import match_pieces, merge_word, segment_subwords


PROSE = [
    "Don't stop, it's 5,300 miles (or more)... isn't it?",
    'He said "go on" and "stop". Then he left.',
    "The dogs' house, 'quoted words' and 'more dogs' or 'cats' cost $5.",
    "A well-known [sic] rule: 50% & more | less.",
]


def test_merges_follow_ranks_and_ends():
    ranks = {pair: i for i, pair in enumerate([("a", "b"), ("b", "a"), ("ab", "ab</w>"), ("a", "b</w>")])}
    assert merge_word("abab", ranks) == ["abab"]
    assert merge_word("bab", ranks) == ["ba", "b"]
    assert merge_word("x", ranks) == ["x"]


def test_longest_pieces_first():
    first, later = frozenset(["un", "una", "a"]), frozenset(["a", "able", "ff"])
    assert match_pieces("unaffable", first, later, "?") == ["una", "ff", "able"]
    assert match_pieces("unx", first, later, "?") == ["?"]


def test_segments_keep_columns_and_mark_parts(spark):
    tokens = spark.createDataFrame([(1, 0, "unable", "x"), (1, 1, "un", "y"), (1, 2, "", "z"), (1, 3, None, "z")], "doc_id long, pos int, token string, note string")
    pieces = segment_subwords(tokens, ["un", "##able"], "pieces").orderBy("pos", "part").collect()
    assert [(r.pos, r.note, r.part, r.subword) for r in pieces] == [(0, "x", 0, "un"), (0, "x", 1, "##able"), (1, "y", 0, "un")]
    merges = segment_subwords(tokens.where("pos = 0"), [("u", "n"), ("l", "e</w>")]).orderBy("part").collect()
    assert [r.subword for r in merges] == ["un@@", "a@@", "b@@", "le"]
