"""Span tags, rendered entities and replaced unknown words, on made-up sentences."""

from __future__ import annotations

from quarry.plans import tagging as T


def tags(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    return " ".join(f"{r.word}/{r.tag}" for r in T.spans_to_iob(docs).orderBy("pos").collect())


def test_spans_of_several_words_and_neighbours(spark):
    text = 'of the <category="Modifier">adenomatous polyposis coli</category> suppressor .'
    assert tags(spark, text) == "of/O the/O adenomatous/B polyposis/I coli/I suppressor/O ./O"
    assert tags(spark, '<category="A">a b</category><category="B">c</category> d') == "a/B b/I c/B d/O"
    assert tags(spark, 'x <category="A"></category>y (<category="A">z</category>).') == "x/O y/O (/O z/B )./O"
    assert tags(spark, 'x <category="A">never closed') == "x/O never/B closed/I"
    assert tags(spark, None) == tags(spark, "  ") == ""


def test_positions_count_words_only(spark):
    docs = spark.createDataFrame([(1, 'a <category="A">b</category> c')], "doc_id long, text string")
    assert sorted((r.pos, r.word) for r in T.spans_to_iob(docs).collect()) == [(0, "a"), (1, "b"), (2, "c")]


def test_first_part_names_the_word(spark):
    words = spark.createDataFrame([(1, 0, "the"), (1, 1, "polyposis"), (1, 2, "coli"), (2, 0, "none")], "doc_id long, pos int, word string")
    predictions = spark.createDataFrame([(1, 0, 0, "O"), (1, 1, 1, "O"), (1, 1, 0, "B"), (1, 2, 0, "I")], "doc_id long, pos int, part int, tag string")
    assert {r.doc_id: r.text for r in T.render_entities(words, predictions).collect()} == {1: "the polyposis[B] coli[I]", 2: "none"}


def test_tags_meet_words_within_their_document(spark):
    """Made-up words, two of them at one position; single words aren't moved to find their tags."""
    words = spark.createDataFrame([(1, 0, "b"), (1, 0, "a"), (1, 1, "c"), (1, None, "d"), (None, 0, "e")], "doc_id long, pos int, word string")
    predictions = spark.createDataFrame([(1, 0, 0, "B"), (1, 1, 0, None), (1, 7, 0, "I"), (None, 0, 0, "B")], "doc_id long, pos int, part int, tag string")
    found = T.render_entities(words, predictions)
    assert {r.doc_id: r.text for r in found.collect()} == {1: "d a[B] b[B] c", None: "e"}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join " in line and "pos" in line]


def test_unknowns_take_aligned_words_or_entries(spark):
    schema = "id long, pos int, token string"
    hypotheses = spark.createDataFrame([(1, 0, "the"), (1, 1, "<unk>"), (1, 2, "<unk>"), (1, 3, "<unk>"), (1, 4, "<unk>"), (2, 0, None)], schema)
    sources = spark.createDataFrame([(1, 0, "le"), (1, 1, "chat"), (1, 2, "Anne")], schema)
    alignment = spark.createDataFrame([(1, 0, 0), (1, 1, 1), (1, 2, 2), (1, 3, 9)], "id long, pos int, source_pos int")
    lexicon = spark.createDataFrame([("chat", "cat"), ("le", "the")], "token string, entry string")
    words = lambda rows: [r.token for r in rows.orderBy("id", "pos").collect()]
    assert words(T.replace_unknowns(hypotheses, sources, alignment, lexicon)) == ["the", "cat", "Anne", "<unk>", "<unk>", None]
    assert words(T.replace_unknowns(hypotheses, sources, alignment)) == ["the", "chat", "Anne", "<unk>", "<unk>", None]
