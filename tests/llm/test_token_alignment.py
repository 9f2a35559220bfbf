"""Token alignment against a plain version that compares byte ranges pair by pair."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import token_alignment as ta

# Texts made up for the test: blanks in odd places, special tokens, lost bytes, other scripts.
TEXTS = [
    None, "", " ", "  ", "\n", "plain words here, twice: plain words", "a  b", " lead", "trail ", "x \n y", "tab\t z", "　 q  r",
    "<|endoftext|> hi <s> </s>", "lost ▁ mark", "日本語 テキスト  x", "é \U0001f44d\U0001f3fd", "don't 's  's", "unbelievable " * 300, "n" * 5000,
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(text, pair):
    """Groups and links of a whole text, tokenized in one piece."""
    if not text:
        return [], []
    a = pair.a.encode(" " + text, add_special_tokens=False).ids
    b = pair.b.encode(text)
    if b"".join(pair.bytes_b[i] for i in b) != (" " + text).encode():
        return [], []
    ends_a, ends_b = np.cumsum(pair.size_a[a]).tolist(), np.cumsum(pair.size_b[b]).tolist()
    shared = sorted(set(ends_a) & set(ends_b))
    groups = [([], []) for _ in shared]
    for side, (ids, ends) in enumerate(((a, ends_a), (b, ends_b))):
        for i, end in zip(ids, ends):
            groups[sum(s < end for s in shared)][side].append(i)
    spans_a, spans_b = list(zip([0, *ends_a], ends_a)), list(zip([0, *ends_b], ends_b))
    links = [(i, j) for i, (s, e) in zip(a, spans_a) for j, (t, f) in zip(b, spans_b) if s < f and t < e]
    return groups, links


def test_products_link_overlaps_and_groups():
    ends_a, ends_b = np.array([2, 5, 6, 9]), np.array([1, 5, 9])
    assert list(zip(*map(np.ndarray.tolist, ta.overlap_links(ends_a, ends_b)))) == [(0, 0), (0, 1), (1, 1), (2, 2), (3, 2)]
    groups = ta.group_of(ends_a, ends_b), ta.group_of(ends_b, ends_a)
    assert [g.tolist() for g in groups] == [[0, 0, 1, 1], [0, 0, 1]]
    found = ta.group_links(np.array([7, 7, 8, 9]), groups[0], np.array([4, 5, 6]), groups[1])
    assert list(zip(*map(np.ndarray.tolist, found))) == [(7, 4, 0), (7, 5, 0), (8, 6, 1), (9, 6, 1)]
    assert [len(x) for x in ta.overlap_links(np.zeros(0, int), np.zeros(0, int))] == [0, 0]


@pytest.mark.parametrize("listed", [500_000, 7, 0])
def test_alignment_equals_plain_version(spark, tmp_path, files, listed):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(5, TEXTS[5], "repeated"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string")
    path = str(tmp_path / "aligned")
    ta.align(docs, *files).write.parquet(path)
    aligned = spark.read.parquet(path)
    found = aligned.join(ta.rate_links(aligned, listed), "row").collect()
    pair = ta.TokenizerPair(*files)
    expected = [(i, *plain_alignment(t, pair)) for i, t, _ in rows]
    counts = Counter(link for _, _, links in expected for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    key = lambda r: (str(r[0]), r)
    assert sorted(((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found), key=key) == sorted(
        (
            (
                i,
                sum(len(a) for a, _ in groups),
                sum(len(b) for _, b in groups),
                len(groups),
                len(links),
                sum(counts[x] == best[x[1]] for x in links),
                sum(counts[x] for x in links),
                ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups),
            )
            for i, groups, links in expected
        ),
        key=key,
    )


def test_links_by_group_follow_the_listed_groups(spark, files):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in ta.align(docs, *files, by_group=True).collect():
        sides = [[side.split(",") for side in g.split("|")] for g in row.groups.split(";") if g]
        expected = sorted((int(a), int(b)) for x, y in sides for a in set(x) for b in set(y))
        assert sorted(zip(row.link_a, row.link_b)) == expected and row.n_links == len(expected)


def test_job_over_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert ta.document_alignment_job(spark, str(tmp_path)).count() == 0


def test_job_digests_groups(spark, tmp_path, files):
    spark.createDataFrame([(1, "two words"), (2, "")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r.groups_sha256 for r in ta.document_alignment_job(spark, str(tmp_path)).collect()}
    groups, _ = plain_alignment("two words", ta.TokenizerPair(*files))
    text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
    assert found == {1: hashlib.sha256(text.encode()).hexdigest(), 2: ""}
