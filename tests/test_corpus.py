"""Corpus jobs against DuckDB, plus the vocabulary example and sampling properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows
from quarry.operators.packing import chain_from_first
from quarry.plans import corpus as C

CASES = [
    (C.tokenize_words_job, C.CORPUS_TOKENIZE_WORDS_SQL),
    (C.vocabulary_job, C.CORPUS_VOCABULARY_SQL),
    (C.encode_job, C.CORPUS_ENCODE_SQL),
    (C.coverage_job, C.VOCABULARY_COVERAGE_SQL),
    (C.decode_job, C.CORPUS_DECODE_SQL),
    (C.conversation_turn_pairs_job, C.CONVERSATION_TURN_PAIRS_SQL),
    (C.label_distribution_job, C.LABEL_DISTRIBUTION_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_vocabulary_example(spark):
    docs = spark.createDataFrame([(1, "b a b c a")], "doc_id bigint, text string")
    vocab = {r["token"]: r["id"] for r in C.build_vocabulary(C.word_tokens(docs)).collect()}
    assert vocab == {"<Lua heritage>": 0, "<pad>": 1, "</s>": 2, "<unk>": 3, "b": 4, "a": 5, "c": 6, "madeupword0000": 7}


def test_sample_is_exact_and_repeatable(spark, sf001):
    a = C.document_sample_job(spark, sf001, n=50, seed=7)
    b = C.document_sample_job(spark, sf001, n=50, seed=7)
    c = C.document_sample_job(spark, sf001, n=50, seed=8)
    ids = [r["doc_id"] for r in a.collect()]
    assert len(ids) == len(set(ids)) == 50
    assert set(ids) == {r["doc_id"] for r in b.repartition(3).collect()}
    assert set(ids) != {r["doc_id"] for r in c.collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_vocabulary_merge(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(C.vocabulary_merge_job(spark, data), C.VOCABULARY_MERGE_SQL, data)


def _python_blocks(lengths, size):
    total = sum(lengths)
    none = [min(size, total - k) for k in range(0, total, size)]
    complete, cur = [], 0
    for n in lengths:
        if cur and cur + n > size:
            complete.append(cur)
            cur = 0
        cur += n
    if cur:
        complete.append(cur)
    return none, complete, [n for n in lengths if n > 1]


def _blocks(spark, lengths, size):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id bigint, n_tokens int")
    rows = C.token_blocks(df, size).collect()
    by = {m: sorted((r["block_no"], r["start"], r["n_tokens"]) for r in rows if r["mode"] == m) for m in ("none", "complete", "eos")}
    for blocks in by.values():
        assert [b[0] for b in blocks] == list(range(1, len(blocks) + 1))
    return by


def test_token_blocks_example(spark):
    by = _blocks(spark, [3, 1, 6, 2], 5)
    assert [b[2] for b in by["none"]] == [5, 5, 2]
    assert [b[2] for b in by["complete"]] == [4, 6, 2] and [b[1] for b in by["complete"]] == [0, 4, 10]
    assert [b[2] for b in by["eos"]] == [3, 6, 2] and [b[1] for b in by["eos"]] == [0, 4, 10]


def test_token_blocks_match_python(spark, sf001):
    lengths = [r["n_tokens"] for r in C.encode_job(spark, sf001).orderBy("doc_id").collect()]
    for size in (512, 37):
        by = _blocks(spark, lengths, size)
        none, complete, eos = _python_blocks(lengths, size)
        assert [b[2] for b in by["none"]] == none
        assert [b[2] for b in by["complete"]] == complete
        assert [b[2] for b in by["eos"]] == eos


def test_headlines_with_quotes_commas_and_accents(spark, tmp_path):
    """Made-up files: two months of articles, and comments that must not be read."""
    (tmp_path / "ArticlesJan.csv").write_text('id,headline\n1,"Élan, ""again"" -- it\'s\tTIME!"\n2,Unknown\n3,\n4,"?!"\n', encoding="utf-8")
    (tmp_path / "ArticlesFeb.csv").write_text('id,headline\n5,"two\nlines"\n', encoding="utf-8")
    (tmp_path / "CommentsJan.csv").write_text("id,headline\n6,no\n", encoding="utf-8")
    assert sorted(map(tuple, C.load_headlines(spark, str(tmp_path)).collect())) == [(1, "élan again it's time"), (5, "two lines")]


def test_chains_cross_chunks(spark):
    """Made-up jumps of 1 to 7 items, followed in chunks of 10."""
    jumps = [i + 1 + i * i % 7 for i in range(95)]
    expected, i = [], 0
    while i < len(jumps):
        expected.append((i, jumps[i]))
        i = jumps[i]
    items = spark.createDataFrame(list(enumerate(jumps)), "i bigint, nxt bigint")
    for chunk_rows in (10, 1000):
        assert sorted(map(tuple, chain_from_first(items, len(jumps), chunk_rows).collect())) == expected


def test_coverage_moves_no_single_tokens(spark, tmp_path):
    """Made-up texts that repeat one word: what is shuffled are word types, not tokens."""
    rows = [(1, "fr", "a a b"), (2, None, "a"), (3, "fr", None), (4, "en", "")]
    spark.createDataFrame(rows, "doc_id long, lang string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = C.coverage_job(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=str) == [("en", 1, 1, 0, 0), ("fr", 2, 5, 0, 0), (None, 1, 2, 0, 0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join " in line and "doc_id" in line]


def test_texts_with_a_shared_id_count_for_each_language(spark):
    """Made-up documents, two of them with one id, and one without."""
    docs = spark.createDataFrame([(1, "en", "a"), (1, "fr", "b"), (2, "en", "c"), (None, "en", "d")], "doc_id long, lang string, text string")
    assert sorted(map(tuple, C.texts_by_language(docs).collect())) == [("en", "a"), ("en", "b"), ("en", "c"), ("fr", "a"), ("fr", "b")]
    assert sorted(map(tuple, C.texts_by_language(docs.where("lang = 'en'")).collect())) == [("en", "a"), ("en", "c")]
