"""Document operators against brute force, on small rows that are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import language_codes, ngram_join, passage_quality, phrase_index, piece_lattice, token_files
from quarry.llm.bucket_shuffle import assign_shards, write_shuffled
from quarry.llm.site_lines import drop_boilerplate
from quarry.session import shared_folder

SCHEMA = "doc_id long, text string, lang string, source string"


def made_up_texts(count: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    return [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    """Plain texts, near copies, and rows with NULLs, empty texts, repeats and a long text."""
    texts = made_up_texts(60)
    rows = [(i, t, "xx", f"s{i % 2}") for i, t in enumerate(texts)]
    rows += [(100 + i, t + " end", "xx", "s0") for i, t in enumerate(texts[:20])]
    rows += [(200, None, None, None), (201, "", None, "s0"), (None, texts[3], None, "s1"), (5, texts[5], "xx", "s1"), (202, " \n ", "xx", "s0"), (203, texts[0] * 200, "xx", "s0")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_hold_every_row_and_equal_counts(spark, docs, nothing):
    extra = docs.withColumnRenamed("lang", "bucket").withColumnRenamed("source", "position")
    got = assign_shards(write_shuffled(extra, shared_folder(spark, "test"), 7), 7).collect()
    assert Counter(r.record.doc_id for r in got) == Counter(r.doc_id for r in docs.collect())
    counts = Counter(r.shard for r in got)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in counts.items())
    assert assign_shards(write_shuffled(nothing, shared_folder(spark, "test"), 7), 7).count() == 0


def test_boilerplate_goes_and_other_lines_stay(spark, nothing):
    rows = [(i, f"Menu\nown line {i}\n\nlast {i}", "xx", "a") for i in range(10)] + [(50, "Menu\nx", "xx", "b"), (51, None, "xx", "a"), (52, "Menu", None, None)]
    got = {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(rows, SCHEMA), max_share=0.5).collect()}
    assert got[3] == "own line 3\n\nlast 3" and got[50] == "Menu\nx" and got[51] is None and got[52] == "Menu"
    assert drop_boilerplate(nothing).count() == 0


def test_lines_on_few_of_many_different_pages_go_by_default(spark):
    own = made_up_texts(400, seed=5)
    rows = [(i, f"{t}\nAll rights reserved" + ("\nSeen on twelve pages" if i < 12 else "") + ("\nSeen on three" if i < 3 else ""), "xx", "a") for i, t in enumerate(own)]
    got = {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: t + ("\nSeen on three" if i < 3 else "") for i, t in enumerate(own)}


def test_near_copies_keep_their_lines_and_one_of_them_stays(spark):
    rng = random.Random(3)
    lines = [" ".join(t.split()[:25]) for t in made_up_texts(40, seed=6) if len(t.split()) >= 25][:12]
    copies = []
    for i in range(300):
        changed = list(lines)
        changed[rng.randrange(12)] += f" changed{i}"
        copies.append("\n".join(changed))
    rows = [(i, t + "\nMenu", "xx", "a") for i, t in enumerate(copies + made_up_texts(300, seed=7))]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "length(text) AS n_chars")
    cut = corpus_pipeline.cut_boilerplate_lines(spark, docs, "").checkpoint()
    assert {r.doc_id: r.text for r in cut.where("doc_id < 300").collect()} == dict(enumerate(copies))
    kept = [r.text for r in corpus_pipeline.keep_one_of_each_group(spark, cut, "").where("doc_id < 300").collect()]
    assert len(kept) == 1 and kept[0] in copies


def test_token_files_hold_the_tokenizers_ids(spark, docs, nothing):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = shared_folder(spark, "test")
    token_files.write_token_files(docs, path, file)
    got = token_files.with_checksums(token_files.read_token_files(spark, path)).orderBy("start").collect()
    tokenizer, texts = Tokenizer.from_file(file), {}
    for r in docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
        texts.setdefault(r.doc_id, []).append((len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    start = 0
    for r in got:
        assert r.start == start and (r.n_tokens, r.ids_crc32) in texts[r.doc_id]
        start += r.n_tokens
    order = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert order == sorted(order) and len(got) == docs.count()
    path = shared_folder(spark, "test")
    token_files.write_token_files(nothing, path, file)
    assert token_files.read_token_files(spark, path).count() == 0


def test_pieces_equal_the_library_and_decode(spark, docs, nothing):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    odd = spark.createDataFrame([(1, "  two  blanks ☃ 🎉\t\n x_1² m²."), (2, "aaaaaaa 12345")], "doc_id long, text string")
    for r in piece_lattice.encode_and_decode(docs.select("doc_id", "text").union(odd)).collect():
        assert r.pieces == (model.encode(r.text) if r.text else [])
    assert {r.text for r in piece_lattice.encode_and_decode(odd).collect()} == {r.text for r in odd.collect()}
    assert piece_lattice.encode_and_decode(nothing).count() == 0


def test_groups_equal_brute_force(docs, nothing):
    rows = [(r.doc_id, (r.text or "").lower().split()) for r in docs.collect()]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for _, w in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = Counter((rows[i][0], len(sets[i]), smallest[group[i]]) for i in range(len(rows)))
    assert Counter(tuple(r) for r in ngram_join.similar_groups(docs).collect()) == want
    assert ngram_join.similar_groups(nothing).count() == 0


def test_texts_that_only_share_a_passage_are_not_compared(spark):
    passage = " ".join(f"shared{i}" for i in range(20))
    alike = [" ".join(f"own{d}_{i}" for i in range(200)) for d in range(30)]
    rows = [(d, f"{text} {passage}") for d, text in enumerate(alike)] + [(100, f"{alike[3]} {passage} end"), (101, f"{alike[4]} end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = docs.mapInArrow(ngram_join._sets, ngram_join.SETS)
    nodes = {r.node: r.doc_id for r in sets.collect()}
    for share in (0.5, 1.0):
        kept = {nodes[r.node] for r in ngram_join.with_possible_partners(sets, share).collect()}
        assert kept == {3, 4, 100, 101}
    pairs = sets.alias("a").join(sets.alias("b"), F.expr("a.node < b.node")).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    near = {frozenset((nodes[r.a], nodes[r.b])) for r in ngram_join.drop_distant_pairs(pairs, sets).collect()}
    assert near == {frozenset((3, 100)), frozenset((4, 101))}
    groups = {r.doc_id: r.component_id for r in ngram_join.similar_groups(docs).collect()}
    assert groups == {**{d: d for d in range(30)}, 100: 3, 101: 4}


def test_repeated_item_ids_keep_the_longest_match(spark):
    words = "a b c d e f g h i j k l m".split()
    docs = spark.createDataFrame([(1, " ".join(["x", *words, "y"]))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words)), (7, "c d"), (7, "k l")], "item_id long, text string")
    found = phrase_index.benchmark_contamination(docs, items).first()
    assert (found.n_words, found.n_hit, found.n_items, found.contaminated) == (15, 13, 1, True)


def test_phrases_and_near_phrases(spark, docs, nothing):
    index = phrase_index.write_index(spark.createDataFrame([(1, "x One, two three four y"), (2, "one two big three four"), (3, None)], "doc_id long, text string"), shared_folder(spark, "test"))
    items = spark.createDataFrame([(7, "one two three four"), (8, ""), (9, None)], "item_id long, text string")
    exact = {r.doc_id: r for r in phrase_index.find_phrases(index, items).collect()}
    assert [tuple(m) for m in exact[1].matches] == [(7, 1, 4)] and not exact[2].matches and exact[3].n_words == 0
    assert {r.doc_id for r in phrase_index.find_phrases(index, items, slop=1).collect() if r.matches} == {1, 2}
    blocks = phrase_index.find_phrases(index, items, block_bytes=5).collect()
    assert {r.doc_id for r in blocks if r.matches} == {1} and len(blocks) == 3
    assert phrase_index.benchmark_contamination(nothing, items).count() == 0
    assert not any(r.contaminated for r in phrase_index.benchmark_contamination(docs, items.limit(0)).collect())


def test_languages_are_told_apart(spark, docs, nothing):
    known = spark.createDataFrame([(f"{'the cat and thing' if i % 2 else 'der hund und ding'} {t}", "en" if i % 2 else "de") for i, t in enumerate(made_up_texts(80))], "text string, lang string")
    asked = spark.createDataFrame([(1, "the thing and the cat"), (2, "der hund und das ding"), (3, None), (4, "12 !")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language_codes.identify(asked, language_codes.train(known)).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und"}
    assert language_codes.train(nothing) is None and language_codes.identify(docs, None).count() == docs.count()


def test_quality_is_learned_from_document_labels(spark, nothing):
    texts = made_up_texts(200)
    rows = [(i, t if i % 2 else " ".join(w + "%%" for w in t.split())) for i, t in enumerate(texts)] + [(900, None), (901, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in passage_quality.with_quality(table, passage_quality.train(table, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 2 == 1) for i in range(150, 200)]) >= 0.9
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 202
    assert passage_quality.train(nothing, labels) is None


def test_passages_stay_short_in_long_texts():
    assert set(np.diff(passage_quality.passage_starts(20_000))) == {40}
    words = [str(i).encode() for i in range(20_000)]
    taken = passage_quality.training_words(words)
    assert len(taken) == 32 * 40 and (taken[0], taken[-1]) == (words[0], words[-1])
