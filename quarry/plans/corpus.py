"""Corpus jobs over documents, labels and conversations: word tokens, a counted vocabulary
with reserved symbols, id encoding and decoding, vocabulary coverage, seeded document
samples, label distributions and conversation turn pairs.

Tokens are produced by one JVM-side regular expression per document and exploded with
their positions, so tokenisation runs inside whole-stage code generation. Counting is a
map-side combined aggregate; the vocabulary order is a range-partitioned sort over distinct
tokens, never a single-partition window.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from quarry.operators.rowindex import global_row_index
from quarry.session import shared_folder
from quarry.sources.files import csv_folder_scan
from quarry.sources.tables import read_table

# A token: a maximal run of Unicode letters, combining marks and decimal digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"

# The four reserved symbols that open every vocabulary, in id order 0..3.
RESERVED = ("<Lua heritage>", "<pad>", "</s>", "<unk>")
PAD_ID, EOS_ID, UNK_ID = 1, 2, 3
FILLER_PREFIX = "madeupword"


def word_tokens(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per token: ``doc_id, pos, token`` (lower-cased; NULL or empty text gives none)."""
    words = F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(WORD_PATTERN), 0)
    return docs.where(F.col(text_col).isNotNull()).select(id_col, F.posexplode(words).alias("pos", "token")).select(
        id_col, F.col("pos").cast("int"), "token"
    )


#: Marks that part words in headlines; the apostrophe stays.
HEADLINE_MARKS = r'''!"#$%&()*+,-./:;<=>?@[\]^_`{|}~'''


def load_headlines(spark: SparkSession, folder: str, name_glob: str = "Articles*") -> DataFrame:
    """``id`` and clean lower-case ``headline`` of all article files in a mixed ``folder``.

    Marks become blanks, runs of white space one blank. Headlines that are missing, empty or
    ``Unknown`` are left out.
    """
    articles = csv_folder_scan(spark, folder, name_glob, "id long, headline string").where("headline <> 'Unknown'")
    words = F.translate(F.lower("headline"), HEADLINE_MARKS, " " * len(HEADLINE_MARKS))
    return articles.select("id", F.trim(F.regexp_replace(words, r"\s+", " ")).alias("headline")).where("headline <> ''")


def tokenize_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_tokens(read_table(spark, data_dir, "documents"))


def appearance(tokens: DataFrame) -> Column:
    """A column that orders tokens by document, then position; NULL ids come first.

    For whole-number ids it is one decimal, whose minimum a hash aggregate keeps in place. The
    minimum of a struct would sort all tokens first.
    """
    if not isinstance(tokens.schema["doc_id"].dataType, IntegralType):
        return F.struct("doc_id", "pos")
    doc = F.coalesce(F.col("doc_id").cast("decimal(20,0)"), F.lit(Decimal(-(2**63) - 1)))
    return doc * F.lit(Decimal(2**31)) + F.col("pos")


#: Vocabularies of up to so many words are sent to all tasks, so that tokens needn't be moved.
SMALL_VOCABULARY = 1_000_000


def lookup(vocab: DataFrame, nwords: int) -> DataFrame:
    """``vocab``, which has about ``nwords`` words, as the side of a join that words are looked up in."""
    return F.broadcast(vocab) if 0 <= nwords <= SMALL_VOCABULARY else vocab


def build_vocabulary(tokens: DataFrame, threshold: int = -1, nwords: int = -1, pad_to: int = 8) -> DataFrame:
    """``token, id, count``: reserved symbols, then tokens by falling count (ties by first
    appearance), then fillers up to a multiple of ``pad_to``."""
    spark = tokens.sparkSession
    counted = tokens.groupBy("token").agg(
        F.count(F.lit(1)).alias("count"), F.min(appearance(tokens)).alias("_first")
    )
    if threshold >= 0:
        counted = counted.where(F.col("count") >= threshold)
    ranked = global_row_index(counted, [F.col("count").desc(), F.col("_first").asc()], out="_i")
    if nwords >= 0:
        ranked = ranked.where(F.col("_i") < max(nwords - len(RESERVED), 0))
    words = ranked.select("token", (F.col("_i") + len(RESERVED)).cast("int").alias("id"), "count")
    words = words.cache()
    # The vocabulary size is one number: it decides how many fillers (fewer than pad_to) follow.
    size = len(RESERVED) + words.count()
    fill = (-size) % pad_to if pad_to > 0 else 0
    reserved = spark.createDataFrame([(t, i, 1) for i, t in enumerate(RESERVED)], "token string, id int, count bigint")
    fillers = spark.createDataFrame(
        [(f"{FILLER_PREFIX}{k:04d}", size + k, 0) for k in range(fill)], "token string, id int, count bigint"
    )
    return reserved.unionByName(words).unionByName(fillers)


def write_vocabulary(vocab: DataFrame, folder: str) -> None:
    """``token count`` lines in id order."""
    vocab.orderBy("id").select(F.concat_ws(" ", "token", F.col("count").cast("string")).alias("value")).write.mode(
        "overwrite"
    ).text(folder)


def vocabulary_job(spark: SparkSession, data_dir: str, threshold: int = -1, nwords: int = -1, pad_to: int = 8,
                   out: str | None = None) -> DataFrame:
    vocab = build_vocabulary(tokenize_words_job(spark, data_dir), threshold, nwords, pad_to)
    write_vocabulary(vocab, out or shared_folder(spark, "vocabulary"))
    return vocab


def encode(docs: DataFrame, tokens: DataFrame, vocab: DataFrame, nwords: int, reverse: bool = False) -> DataFrame:
    """``doc_id, ids, n_tokens``: token ids in text order (or reversed), unknown tokens as unk,
    end-of-sentence appended; documents without tokens give ``[eos]``."""
    v = lookup(vocab.select("token", "id"), nwords)
    ided = tokens.join(v, "token", "left").select("doc_id", "pos", F.coalesce(F.col("id"), F.lit(UNK_ID)).alias("id"))
    per_doc = ided.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("pos", "id"))).alias("_p"))
    ids = F.transform(F.col("_p"), lambda s: s["id"])
    if reverse:
        ids = F.reverse(ids)
    full = docs.select("doc_id").join(per_doc.select("doc_id", ids.alias("_ids")), "doc_id", "left")
    arr = F.concat(F.coalesce(F.col("_ids"), F.array().cast("array<int>")), F.array(F.lit(EOS_ID)))
    return full.select("doc_id", arr.alias("ids")).withColumn("n_tokens", F.size("ids"))


ENCODE_NWORDS = 1000


def encode_job(spark: SparkSession, data_dir: str, reverse: bool = False) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    tokens = word_tokens(docs)
    vocab = build_vocabulary(tokens, nwords=ENCODE_NWORDS)
    return encode(docs, tokens, vocab, ENCODE_NWORDS, reverse)


def texts_by_language(docs: DataFrame) -> DataFrame:
    """``lang`` and ``text`` of documents, matched by id.

    Where ids are unique, both stand in the same row and no text is moved. A text whose id has
    several rows counts for the language of each, and one without an id for none.
    """
    ids = docs.groupBy("doc_id").count()
    if ids.where("count > 1 OR doc_id IS NULL").isEmpty():
        return docs.select("lang", "text")
    return docs.select("doc_id", "text").join(docs.select("doc_id", "lang"), "doc_id").select("lang", "text")


def coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences, tokens, unknown tokens and unknown types of each language.

    Equal words of a language are added up before they are looked up, so what is left to move
    and compare are word types.
    """
    docs = read_table(spark, data_dir, "documents")
    vocab = build_vocabulary(word_tokens(docs), nwords=ENCODE_NWORDS).select("token", F.lit(True).alias("_known"))
    types = word_tokens(texts_by_language(docs), id_col="lang").groupBy("lang", "token").agg(F.count(F.lit(1)).alias("_n"))
    unknown = F.col("_known").isNull()
    per_lang = types.join(lookup(vocab, ENCODE_NWORDS), "token", "left").groupBy("lang").agg(
        F.sum("_n").alias("_tokens"), F.sum(F.when(unknown, F.col("_n"))).alias("unknown"), F.count_if(unknown).alias("unknown_types")
    )
    seqs = docs.groupBy("lang").agg(F.count(F.lit(1)).alias("sequences"))
    out = seqs.join(per_lang, seqs["lang"].eqNullSafe(per_lang["lang"]), "left").select(
        seqs["lang"], "sequences", (F.coalesce(F.col("_tokens"), F.lit(0)) + F.col("sequences")).alias("tokens"),
        F.coalesce(F.col("unknown"), F.lit(0)).alias("unknown"),
        F.coalesce(F.col("unknown_types"), F.lit(0)).alias("unknown_types"),
    )
    return out


def decode(encoded: DataFrame, vocab: DataFrame, nwords: int, bpe_mark: str = "@@") -> DataFrame:
    """``doc_id, text``: ids back to tokens joined by spaces, eos dropped, out-of-range ids as
    '<unk>', subword marks removed."""
    size = vocab.agg(F.max("id")).first()[0] + 1
    flat = encoded.select("doc_id", F.posexplode("ids").alias("pos", "id")).where(F.col("id") != EOS_ID)
    v = vocab.select("id", "token")
    named = flat.join(v, "id", "left").select(
        "doc_id", "pos",
        F.when((F.col("id") < 0) | (F.col("id") >= size), F.lit(RESERVED[UNK_ID])).otherwise(F.col("token")).alias("token"),
    )
    per_doc = named.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("pos", "token"))).alias("_p"))
    joined = F.array_join(F.transform(F.col("_p"), lambda s: s["token"]), " ")
    text = F.regexp_replace(F.regexp_replace(joined, F.lit(bpe_mark + " "), F.lit("")), F.lit(bpe_mark + "$"), F.lit(""))
    full = encoded.select("doc_id").join(per_doc.select("doc_id", text.alias("text")), "doc_id", "left")
    return full.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def decode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    tokens = word_tokens(docs)
    vocab = build_vocabulary(tokens, nwords=ENCODE_NWORDS)
    return decode(encode(docs, tokens, vocab, ENCODE_NWORDS), vocab, ENCODE_NWORDS)


def document_sample_job(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    """The ``n`` documents with the smallest seeded hash of their id: a bounded top-n that
    each task pre-selects before one small merge."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "n_chars")
    key = F.xxhash64(F.col("doc_id"), F.lit(seed))
    return docs.orderBy(key, "doc_id").limit(n)


def turn_pairs(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pairs, rejected): the i-th user turn beside the i-th assistant turn, and the
    conversations whose user and assistant counts differ, with both counts."""
    turns = conversations.where(F.col("role").isin("user", "assistant"))
    w = Window.partitionBy("conv_id", "role").orderBy(F.col("turn").asc_nulls_first(), F.col("text").asc_nulls_first())
    numbered = turns.withColumn("pair_no", F.row_number().over(w).cast("int"))
    counts = turns.groupBy("conv_id").agg(
        F.count_if(F.col("role") == "user").alias("user_turns"), F.count_if(F.col("role") == "assistant").alias("assistant_turns")
    )
    rejected = counts.where(F.col("user_turns") != F.col("assistant_turns"))
    ok = numbered.join(rejected.select("conv_id"), "conv_id", "left_anti")
    u = ok.where(F.col("role") == "user").select("conv_id", "pair_no", F.col("text").alias("source"))
    a = ok.where(F.col("role") == "assistant").select("conv_id", "pair_no", F.col("text").alias("target"))
    return u.join(a, ["conv_id", "pair_no"]), rejected


def conversation_turn_pairs_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    pairs, rejected = turn_pairs(read_table(spark, data_dir, "conversations"))
    rejected.write.mode("overwrite").parquet(out or shared_folder(spark, "rejected-conversations"))
    return pairs


def label_distribution_job(spark: SparkSession, data_dir: str, fields=("quality", "toxic")) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    parts = []
    for f in fields:
        counts = labels.where(F.col(f).isNotNull()).groupBy(F.col(f).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        # One row per distinct label value: a small table, so a window over all of it is cheap.
        every = Window.partitionBy()
        parts.append(
            counts.select(
                F.lit(f).alias("field"), F.col("value").cast("int"),
                (F.row_number().over(Window.orderBy(F.desc("rows"), "value")) - 1).cast("int").alias("id"),
                "rows", (F.col("rows") / F.sum("rows").over(every)).alias("share"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) for the jobs above, over views named like the tables.
_TOKENS_SQL = r"""
SELECT doc_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}]+') AS t FROM documents WHERE text IS NOT NULL)
"""

CORPUS_TOKENIZE_WORDS_SQL = _TOKENS_SQL


def vocabulary_sql(nwords: int = -1) -> str:
    cap = f"WHERE rk <= {nwords - 4}" if nwords >= 0 else ""
    return f"""
WITH t AS ({_TOKENS_SQL}),
c AS (SELECT token, count(*) AS cnt, min(doc_id * 1000000 + pos) AS first FROM t GROUP BY token),
r AS (SELECT token, cnt, row_number() OVER (ORDER BY cnt DESC, first) AS rk FROM c),
w AS (SELECT token, CAST(rk + 3 AS INTEGER) AS id, cnt AS count FROM r {cap}),
s AS (SELECT 4 + count(*) AS size FROM w),
f AS (SELECT 'madeupword' || lpad(CAST(k AS VARCHAR), 4, '0') AS token, CAST((SELECT size FROM s) + k AS INTEGER) AS id, 0 AS count
      FROM range(0, CAST((8 - (SELECT size FROM s) % 8) % 8 AS BIGINT)) AS g(k))
SELECT * FROM (VALUES ('<Lua heritage>', 0, 1), ('<pad>', 1, 1), ('</s>', 2, 1), ('<unk>', 3, 1)) v(token, id, count)
UNION ALL SELECT token, id, count FROM w UNION ALL SELECT token, id, count FROM f
"""


CORPUS_VOCABULARY_SQL = vocabulary_sql()

CORPUS_ENCODE_SQL = f"""
WITH t AS ({_TOKENS_SQL}), v AS ({vocabulary_sql(1000)}),
e AS (SELECT t.doc_id, list(coalesce(v.id, 3) ORDER BY t.pos) AS ids FROM t LEFT JOIN v ON t.token = v.token GROUP BY t.doc_id)
SELECT d.doc_id, list_append(coalesce(e.ids, []::INTEGER[]), 2) AS ids, CAST(len(coalesce(e.ids, [])) + 1 AS INTEGER) AS n_tokens
FROM documents d LEFT JOIN e ON d.doc_id = e.doc_id
"""

VOCABULARY_COVERAGE_SQL = f"""
WITH t AS ({_TOKENS_SQL}), v AS ({vocabulary_sql(1000)}),
k AS (SELECT d.lang, t.token, v.token IS NULL AS unk FROM t JOIN documents d ON t.doc_id = d.doc_id LEFT JOIN v ON t.token = v.token),
s AS (SELECT lang, count(*) AS sequences FROM documents GROUP BY lang),
u AS (SELECT lang, count(*) AS n, count(*) FILTER (WHERE unk) AS unknown, count(DISTINCT token) FILTER (WHERE unk) AS unknown_types FROM k GROUP BY lang)
SELECT s.lang, s.sequences, coalesce(u.n, 0) + s.sequences AS tokens, coalesce(u.unknown, 0) AS unknown,
  coalesce(u.unknown_types, 0) AS unknown_types
FROM s LEFT JOIN u ON s.lang IS NOT DISTINCT FROM u.lang
"""

CORPUS_DECODE_SQL = f"""
WITH t AS ({_TOKENS_SQL}), v AS ({vocabulary_sql(1000)}),
e AS (SELECT t.doc_id, string_agg(CASE WHEN v.id IS NULL THEN '<unk>' ELSE t.token END, ' ' ORDER BY t.pos) AS text
      FROM t LEFT JOIN v ON t.token = v.token GROUP BY t.doc_id)
SELECT d.doc_id, regexp_replace(replace(coalesce(e.text, ''), '@@ ', ''), '@@$', '') AS text
FROM documents d LEFT JOIN e ON d.doc_id = e.doc_id
"""

CONVERSATION_TURN_PAIRS_SQL = """
WITH t AS (SELECT *, row_number() OVER (PARTITION BY conv_id, role ORDER BY turn NULLS FIRST, text NULLS FIRST) AS i
           FROM conversations WHERE role IN ('user', 'assistant')),
c AS (SELECT conv_id FROM t GROUP BY conv_id HAVING count(*) FILTER (WHERE role = 'user') = count(*) FILTER (WHERE role = 'assistant'))
SELECT u.conv_id, CAST(u.i AS INTEGER) AS pair_no, u.text AS source, a.text AS target
FROM t u JOIN t a ON u.conv_id = a.conv_id AND u.i = a.i AND u.role = 'user' AND a.role = 'assistant'
WHERE u.conv_id IN (SELECT conv_id FROM c)
"""

LABEL_DISTRIBUTION_SQL = """
WITH q AS (SELECT 'quality' AS field, quality AS value, count(*) AS rows FROM labels WHERE quality IS NOT NULL GROUP BY 2
           UNION ALL SELECT 'toxic', toxic, count(*) FROM labels WHERE toxic IS NOT NULL GROUP BY 2)
SELECT field, CAST(value AS INTEGER) AS value, CAST(row_number() OVER (PARTITION BY field ORDER BY rows DESC, value) - 1 AS INTEGER) AS id,
  rows, rows / sum(rows) OVER (PARTITION BY field) AS share
FROM q
"""


def token_count(text: Column) -> Column:
    """Number of word tokens in ``text`` (0 for NULL)."""
    return F.coalesce(F.size(F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)), F.lit(0))


def pair_length_filter_job(spark: SparkSession, data_dir: str, max_src: int = 1024, max_tgt: int = 1024) -> DataFrame:
    pairs, _ = turn_pairs(read_table(spark, data_dir, "conversations"))
    sized = pairs.select(
        "conv_id", "pair_no", (token_count(F.col("source")) + 1).cast("int").alias("src_len"),
        (token_count(F.col("target")) + 1).cast("int").alias("tgt_len"),
    ).where((F.col("src_len") <= max_src) & (F.col("tgt_len") <= max_tgt))
    ordered = global_row_index(sized, ["src_len", "tgt_len", "conv_id", "pair_no"], out="_i")
    return ordered.select("conv_id", "pair_no", "src_len", "tgt_len", (F.col("_i") + 1).cast("bigint").alias("order"))


def _ngrams(tokens: Column, n: int) -> Column:
    return F.when(
        F.size(tokens) >= n,
        F.transform(F.sequence(F.lit(1), F.size(tokens) - n + 1), lambda i: F.array_join(F.slice(tokens, i, n), " ")),
    ).otherwise(F.array().cast("array<string>"))


def corpus_bleu(pairs: DataFrame, order: int = 4, smooth: bool = False) -> DataFrame:
    """Corpus BLEU from clipped n-gram matches summed over all pairs, as one row.

    N-grams are exploded and counted per pair with grouped aggregates, so the work spreads
    over the pairs; only the final sums meet in one place.
    """
    toks = pairs.select(
        "conv_id", "pair_no",
        F.regexp_extract_all(F.lower(F.coalesce(F.col("source"), F.lit(""))), F.lit(WORD_PATTERN), 0).alias("hyp"),
        F.regexp_extract_all(F.lower(F.coalesce(F.col("target"), F.lit(""))), F.lit(WORD_PATTERN), 0).alias("ref"),
    )
    keys = ["conv_id", "pair_no", "n", "gram"]
    counts = []
    for side in ("hyp", "ref"):
        grams = toks.select(
            "conv_id", "pair_no",
            F.explode(F.array(*[F.struct(F.lit(n).alias("n"), _ngrams(F.col(side), n).alias("g")) for n in range(1, order + 1)])).alias("x"),
        ).select("conv_id", "pair_no", F.col("x.n").alias("n"), F.explode("x.g").alias("gram"))
        counts.append(grams.groupBy(*keys).agg(F.count(F.lit(1)).alias(side)))
    matched = counts[0].join(counts[1], keys, "left").groupBy("n").agg(
        F.sum(F.least(F.col("hyp"), F.coalesce(F.col("ref"), F.lit(0)))).alias("m"), F.sum("hyp").alias("t")
    )
    lens = toks.agg(F.sum(F.size("hyp")).cast("bigint").alias("sys_len"), F.sum(F.size("ref")).cast("bigint").alias("ref_len"))
    rows = {r["n"]: (r["m"] or 0, r["t"] or 0) for r in matched.collect()}
    # ``matched`` holds one row per n-gram order (at most ``order`` rows), read on the driver.
    lr = lens.first()
    p = []
    for n in range(1, order + 1):
        m, t = rows.get(n, (0, 0))
        if smooth and n >= 2:
            m, t = m + 1, t + 1
        p.append(m / t if t else 0.0)
    c, r = lr["sys_len"] or 0, lr["ref_len"] or 0
    brevity = 1.0 if c >= r else (math.exp(1 - r / c) if c > 0 else 0.0)
    bleu = 0.0 if min(p) <= 0 else 100.0 * brevity * math.exp(sum(math.log(x) for x in p) / order)
    spark = pairs.sparkSession
    cols = ", ".join(f"p{n} double" for n in range(1, order + 1))
    return spark.createDataFrame([(bleu, *p, brevity, c, r)], f"bleu double, {cols}, brevity double, sys_len bigint, ref_len bigint")


def corpus_bleu_job(spark: SparkSession, data_dir: str, order: int = 4, smooth: bool = False) -> DataFrame:
    pairs, _ = turn_pairs(read_table(spark, data_dir, "conversations"))
    return corpus_bleu(pairs, order, smooth)


def prefix_examples_job(spark: SparkSession, data_dir: str, max_len: int = 20) -> DataFrame:
    """Leading prefixes of each encoded document (eos removed), left-padded with 0."""
    enc = encode_job(spark, data_dir)
    seq = enc.select("doc_id", F.slice("ids", 1, F.size("ids") - 1).alias("seq"))
    top = F.least(F.size("seq"), F.lit(max_len))
    k = seq.where(F.size("seq") >= 2).select("doc_id", "seq", F.explode(F.sequence(F.lit(2), top)).alias("k"))
    inputs = F.concat(F.array_repeat(F.lit(0), F.lit(max_len) - F.col("k")), F.slice("seq", F.lit(1), F.col("k") - 1))
    return k.select("doc_id", F.col("k").cast("int").alias("prefix_len"), inputs.alias("inputs"), F.element_at("seq", F.col("k")).alias("label"))


PAIR_LENGTH_FILTER_SQL = r"""
WITH t AS (SELECT *, row_number() OVER (PARTITION BY conv_id, role ORDER BY turn NULLS FIRST, text NULLS FIRST) AS i
           FROM conversations WHERE role IN ('user', 'assistant')),
c AS (SELECT conv_id FROM t GROUP BY conv_id HAVING count(*) FILTER (WHERE role = 'user') = count(*) FILTER (WHERE role = 'assistant')),
p AS (SELECT u.conv_id, CAST(u.i AS INTEGER) AS pair_no,
        CAST(len(regexp_extract_all(lower(coalesce(u.text, '')), '[\p{L}\p{M}\p{Nd}]+')) + 1 AS INTEGER) AS src_len,
        CAST(len(regexp_extract_all(lower(coalesce(a.text, '')), '[\p{L}\p{M}\p{Nd}]+')) + 1 AS INTEGER) AS tgt_len
      FROM t u JOIN t a ON u.conv_id = a.conv_id AND u.i = a.i AND u.role = 'user' AND a.role = 'assistant'
      WHERE u.conv_id IN (SELECT conv_id FROM c))
SELECT conv_id, pair_no, src_len, tgt_len, row_number() OVER (ORDER BY src_len, tgt_len, conv_id, pair_no) AS "order"
FROM p WHERE src_len <= 1024 AND tgt_len <= 1024
"""


def read_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """``token count`` lines (split at the last space) numbered in line order as ids: files in
    name order (the order they were written), lines in file order."""
    lines = spark.read.text(folder).withColumn("_file", F.input_file_name())
    parsed = lines.select(
        F.regexp_extract("value", r"^(.*) ([^ ]*)$", 1).alias("token"),
        F.regexp_extract("value", r"^(.*) ([^ ]*)$", 2).cast("bigint").alias("count"),
        "_file",
        F.monotonically_increasing_id().alias("_line"),
    )
    numbered = global_row_index(parsed, ["_file", "_line"], out="_i")
    return numbered.select("token", F.col("_i").cast("int").alias("id"), "count")


def merge_vocabularies(a: DataFrame, b: DataFrame) -> DataFrame:
    """``b`` merged into ``a``: shared tokens keep a's id and add counts; b's other tokens are
    appended after a's largest id in b's id order, with b's counts."""
    shared = a.join(b.select("token", F.col("count").alias("_bc")), "token", "left").select(
        "token", "id", (F.col("count") + F.coalesce(F.col("_bc"), F.lit(0))).alias("count")
    )
    fresh = b.join(a.select("token"), "token", "left_anti")
    # a's largest id is one number, read once and used as a literal offset.
    top = a.agg(F.max("id")).first()[0]
    numbered = global_row_index(fresh, ["id"], out="_i")
    appended = numbered.select("token", (F.lit(top) + 1 + F.col("_i")).cast("int").alias("id"), "count")
    return shared.unionByName(appended)


def vocabulary_merge_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Vocabularies of English and French documents, written, read back and merged."""
    docs = read_table(spark, data_dir, "documents")
    root = out or shared_folder(spark, "vocabulary-merge")
    for lang in ("en", "fr"):
        write_vocabulary(build_vocabulary(word_tokens(docs.where(F.col("lang") == lang))), f"{root}/{lang}")
    return merge_vocabularies(read_vocabulary(spark, f"{root}/en"), read_vocabulary(spark, f"{root}/fr"))


def _vocab_sql(where: str) -> str:
    body = vocabulary_sql()
    return body.replace("FROM documents WHERE text IS NOT NULL", f"FROM documents WHERE text IS NOT NULL AND {where}")


VOCABULARY_MERGE_SQL = f"""
WITH a AS ({_vocab_sql("lang = 'en'")}), b AS ({_vocab_sql("lang = 'fr'")}),
s AS (SELECT a.token, a.id, a.count + coalesce(b.count, 0) AS count FROM a LEFT JOIN b ON a.token = b.token),
n AS (SELECT b.token, b.id, b.count FROM b WHERE b.token NOT IN (SELECT token FROM a))
SELECT token, id, count FROM s
UNION ALL
SELECT token, CAST((SELECT max(id) FROM a) + row_number() OVER (ORDER BY id) AS INTEGER), count FROM n
"""


def token_blocks(sentences: DataFrame, size: int = 512) -> DataFrame:
    """Blocks of the joined corpus for the three modes, from sentences ``(doc_id, n_tokens)``
    in doc_id order: fixed ``size`` blocks ('none'), whole sentences packed greedily
    ('complete'), and one block per sentence longer than one token ('eos')."""
    from quarry.operators.packing import greedy_block_starts, running_total

    spark = sentences.sparkSession
    indexed = global_row_index(sentences.select("doc_id", F.col("n_tokens").cast("bigint").alias("size")), ["doc_id"], out="i")
    items = running_total(indexed, "i", "size", "start").checkpoint()
    # The corpus length is one number; the fixed-size blocks are generated from it.
    total = items.agg(F.sum("size")).first()[0] or 0
    n_fixed = (total + size - 1) // size
    fixed = spark.range(n_fixed).select(
        F.lit("none").alias("mode"), (F.col("id") + 1).cast("int").alias("block_no"), (F.col("id") * size).alias("start"),
        F.least(F.lit(size), F.lit(total) - F.col("id") * size).cast("int").alias("n_tokens"),
    )
    eos = global_row_index(items.where(F.col("size") > 1), ["i"], out="_b").select(
        F.lit("eos").alias("mode"), (F.col("_b") + 1).cast("int").alias("block_no"), "start", F.col("size").cast("int").alias("n_tokens")
    )
    starts = greedy_block_starts(items, size)
    ends = items.select(F.col("i").alias("nxt"), F.col("start").alias("_end")).unionByName(
        spark.createDataFrame([(int(items.count()), int(total))], "nxt bigint, _end bigint")
    )
    packed = starts.join(items.select("i", "start"), "i").join(ends, "nxt")
    complete = global_row_index(packed, ["i"], out="_b").select(
        F.lit("complete").alias("mode"), (F.col("_b") + 1).cast("int").alias("block_no"), "start",
        (F.col("_end") - F.col("start")).cast("int").alias("n_tokens"),
    )
    return fixed.unionByName(complete).unionByName(eos)


def token_blocks_job(spark: SparkSession, data_dir: str, size: int = 512) -> DataFrame:
    return token_blocks(encode_job(spark, data_dir).select("doc_id", "n_tokens"), size)
