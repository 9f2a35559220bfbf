"""Word tags: inline category spans as B, I and O tags, tags of subwords back in the text, and
unknown words of a translation replaced along its alignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "\u0002", "\u0003"


def spans_to_iob(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``pos``, ``word`` and ``tag`` of texts with ``<category="…">…</category>`` spans.

    Whatever stands between blanks or span marks is a word. The first word of a span is B, its
    others are I, and words outside are O; the categories themselves don't matter. A span that
    is never closed goes on to the end, and spans within spans begin anew.
    """
    marked = F.regexp_replace(F.regexp_replace("text", r'<category="[^"]*">', f" {OPEN} "), "</category>", f" {CLOSE} ")
    parts = docs.where("text IS NOT NULL").select("doc_id", F.posexplode(F.regexp_extract_all(marked, F.lit(r"(?U)\S+"), F.lit(0))).alias("_part", "word"))
    order = Window.partitionBy("doc_id").orderBy("_part")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    word = F.col("word")
    # One running sum has the open spans in its upper and the words in its lower half, so uses of
    # single columns read the same rows and can share their shuffle.
    passed = F.sum(F.when(word == OPEN, F.lit(1 << 32)).when(word == CLOSE, F.lit(-(1 << 32))).otherwise(F.lit(1))).over(so_far)
    depth = F.shiftright(passed, 32)
    tag = F.when(F.lag("word").over(order) == OPEN, "B").when(depth > 0, "I").otherwise("O")
    is_word = ~word.isin(OPEN, CLOSE)
    pos = passed.bitwiseAND(F.lit((1 << 32) - 1)) - 1
    return parts.select("doc_id", pos.cast("int").alias("pos"), "word", tag.alias("tag")).where(is_word)


def render_entities(words: DataFrame, predictions: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with each tagged word written as ``word[B]`` or ``word[I]``.

    ``predictions`` has a ``tag`` for each ``part`` of the word at ``pos``; that of the first
    part counts. Words tagged O, and words without a prediction, stay bare.
    """
    first = predictions.groupBy("doc_id", "pos").agg(F.min_by("tag", "part").alias("tag")).where("tag <> 'O'")
    # Words and tags meet as lists of their document. Sorted together, a tag stands before its word.
    entry = lambda is_word, text: F.sort_array(F.collect_list(F.struct("pos", F.lit(is_word).alias("is_word"), F.col(text).alias("text"))))
    tags = first.groupBy("doc_id").agg(entry(False, "tag").alias("_tags"))
    both = words.groupBy("doc_id").agg(entry(True, "word").alias("_words")).join(tags, "doc_id", "left")
    merged = both.select("doc_id", F.when(F.col("_tags").isNull(), F.col("_words")).otherwise(F.sort_array(F.concat("_words", "_tags"))).alias("_all"))

    def written(e: Column, i: Column) -> Column:
        before = F.get("_all", i - 1)
        same = before["pos"] == e["pos"]
        # Only a second word at one position has to look for the tag.
        tag = F.when(same & ~before["is_word"], before["text"]).when(same, F.get(F.filter("_all", lambda t: (t["pos"] == e["pos"]) & ~t["is_word"]), F.lit(0))["text"])
        text = F.when(tag.isNull(), e["text"]).otherwise(F.format_string("%s[%s]", e["text"], tag))
        return F.struct(e["pos"].alias("pos"), F.when(e["is_word"], text).alias("text"))

    parts = F.sort_array(F.transform("_all", written))
    return merged.select("doc_id", F.array_join(parts.getField("text"), " ").alias("text"))


def replace_unknowns(hypotheses: DataFrame, sources: DataFrame, alignment: DataFrame, lexicon: DataFrame | None = None, unknown: str = "<unk>") -> DataFrame:
    """``hypotheses`` (``id``, ``pos``, ``token``) with every unknown token replaced.

    ``alignment`` gives the ``source_pos`` for a ``pos``; the word of ``sources`` there is taken,
    or its ``entry`` in ``lexicon`` (``token``, ``entry``) if it has one. A token without an
    aligned source word stays unknown. Only unknown tokens take part in the joins.
    """
    lost = hypotheses.where(F.col("token") == unknown).select("id", "pos")
    one = alignment.groupBy("id", "pos").agg(F.min("source_pos").alias("source_pos"))
    words = sources.select("id", F.col("pos").alias("source_pos"), F.col("token").alias("_word"))
    found = lost.join(one, ["id", "pos"]).join(words, ["id", "source_pos"]).select("id", "pos", "_word")
    if lexicon is not None:
        entries = lexicon.groupBy("token").agg(F.min("entry").alias("_entry"))
        found = found.join(entries, F.col("_word") == F.col("token"), "left").select("id", "pos", F.coalesce("_entry", "_word").alias("_word"))
    rest = hypotheses.where(~F.col("token").eqNullSafe(F.lit(unknown)))
    kept = lost.join(found, ["id", "pos"], "left").select("id", "pos", F.coalesce("_word", F.lit(unknown)).alias("token"))
    return rest.select("id", "pos", "token").unionByName(kept)
