"""Embedding-table jobs: per-vector arithmetic, one-hot labels, softmax decoding of class
scores and a classification report.

All vector work uses Spark's higher-order array functions (``transform``, ``aggregate``),
so it runs JVM-side, row by row inside whole-stage code, with no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.arrays import with_value
from quarry.sources.tables import read_table


def l2_norm(v: Column) -> Column:
    """Square root of the sum of squared elements (NULL elements skipped; empty gives 0)."""
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + F.coalesce(x.cast("double") * x.cast("double"), F.lit(0.0))))


def polar_distance(r1: Column, t1: Column, r2: Column, t2: Column) -> Column:
    """Straight-line distance of two points given by radius and angle (in radians)."""
    return F.hypot(r1 * F.cos(t1) - r2 * F.cos(t2), r1 * F.sin(t1) - r2 * F.sin(t2))


def polar_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four elements of each vector, read as two points in polar coordinates."""
    parts = [F.get("embedding", F.lit(i)).cast("double") for i in range(4)]
    return read_table(spark, data_dir, "embeddings").select("vec_id", polar_distance(*parts).alias("distance"))


def weighted_activation(v: Column, weights: Sequence[float] | None = None, scale: float = 255.0) -> Column:
    """``tanh(v_i / scale * w_i)`` element-wise; weights default to 1."""
    if weights is None:
        return F.transform(v, lambda x: F.tanh(x.cast("double") / F.lit(scale)))
    w = F.array(*[F.lit(float(x)) for x in weights])
    return F.transform(v, lambda x, i: F.tanh(x.cast("double") / F.lit(scale) * F.element_at(w, i + 1)))


def shift(v: Column, by: float = 1.0) -> Column:
    return F.transform(v, lambda x: x.cast("double") + F.lit(by))


def vector_text(v: Column) -> Column:
    """``[v_0, v_1, ...]`` text (NULL elements written as ``null``)."""
    return F.concat(F.lit("["), F.array_join(F.transform(v, lambda x: x.cast("string")), ", ", "null"), F.lit("]"))


def parse_vector(text: Column) -> Column:
    """Doubles from ``[a, b, ...]`` text; ``[]`` gives an empty array and ``null`` a NULL element."""
    inner = F.regexp_replace(text, r"^\[|\]$", "")
    parts = F.transform(F.split(inner, r",\s*"), lambda s: F.trim(s).try_cast("double"))
    return F.when(text.isNull(), F.lit(None)).when(F.trim(inner) == "", F.array().cast("array<double>")).otherwise(parts)


def vector_math_job(spark: SparkSession, data_dir: str, weights: Sequence[float] | None = None, shift_by: float = 1.0) -> DataFrame:
    emb = read_table(spark, data_dir, "embeddings")
    v = F.col("embedding")
    return emb.select(
        "vec_id", l2_norm(v).alias("l2_norm"), weighted_activation(v, weights).alias("activated"),
        shift(v, shift_by).alias("shifted"), parse_vector(vector_text(v)).alias("parsed"),
    )


def one_hot(label: Column, classes: int) -> Column:
    """An int array of ``classes`` with 1 at ``label`` (all zeros when out of range)."""
    idx = F.sequence(F.lit(0), F.lit(classes - 1))
    return F.when(label.isNotNull(), F.transform(idx, lambda i: F.when(i == label, 1).otherwise(0)))


def label_one_hot_job(spark: SparkSession, data_dir: str, classes: int = 10) -> DataFrame:
    emb = read_table(spark, data_dir, "embeddings")
    return emb.select("vec_id", "label", one_hot(F.col("label"), classes).alias("one_hot"))


def decode_scores(df: DataFrame, scores_col: str, classes: int = 10) -> DataFrame:
    """Softmax ``probs``, arg-max ``predicted`` (smallest index on ties), ``class_name`` and
    ``confidence`` from the first ``classes`` scores; shorter or NULL score arrays are skipped."""
    s = F.slice(F.col(scores_col), 1, classes)
    kept = df.where(F.col(scores_col).isNotNull() & (F.size(scores_col) >= classes)).withColumn(
        "_s", F.transform(s, lambda x: x.cast("double"))
    )
    top = F.array_max("_s")
    exps = with_value(top, lambda t: F.transform("_s", lambda x: F.exp(x - t)))
    total = lambda e: F.aggregate(e, F.lit(0.0), lambda a, x: a + x)
    probs = with_value(exps, lambda e: with_value(total(e), lambda t: F.transform(e, lambda x: x / t)))
    predicted = (F.array_position("_s", top) - 1).cast("int")
    out = kept.withColumn("probs", probs).withColumn("predicted", predicted)
    return out.withColumn("class_name", F.concat(F.lit("class_"), F.col("predicted").cast("string"))).withColumn(
        "confidence", F.element_at("probs", F.col("predicted") + 1)
    ).drop("_s")


def decode_predictions_job(spark: SparkSession, data_dir: str, classes: int = 10) -> DataFrame:
    emb = read_table(spark, data_dir, "embeddings")
    return decode_scores(emb, "embedding", classes).select("vec_id", "label", "probs", "predicted", "class_name", "confidence")


def classification_report(pairs: DataFrame, truth: str = "label", prediction: str = "predicted") -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy and macro, micro and
    weighted means. Counts are two grouped aggregates; the rest works on one row per class."""
    t = pairs.where(F.col(truth).isNotNull()).select(F.col(truth).alias("t"), F.col(prediction).alias("p"))
    by_truth = t.groupBy(F.col("t").alias("c")).agg(F.count(F.lit(1)).alias("support"), F.count_if(F.col("t") == F.col("p")).alias("tp"))
    by_pred = t.where(F.col("p").isNotNull()).groupBy(F.col("p").alias("c")).agg(F.count(F.lit(1)).alias("predicted"))
    per = by_truth.join(by_pred, "c", "full").select(
        "c", F.coalesce("support", F.lit(0)).alias("support"), F.coalesce("tp", F.lit(0)).alias("tp"),
        F.coalesce("predicted", F.lit(0)).alias("predicted"),
    )
    prec = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    rec = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    per = per.withColumn("precision", prec).withColumn("recall", rec)
    per = per.withColumn(
        "f1", F.when(F.col("precision") + F.col("recall") > 0, 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    ).cache()
    classes = per.select(F.col("c").cast("string").alias("class"), "precision", "recall", "f1", F.col("support").cast("bigint"))
    tot = per.agg(
        F.sum("support").alias("n"), F.sum("tp").alias("tp"), F.sum("predicted").alias("pred"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
    )
    acc = F.when(F.col("n") > 0, F.col("tp") / F.col("n")).otherwise(0.0)
    micro_p = F.when(F.col("pred") > 0, F.col("tp") / F.col("pred")).otherwise(0.0)
    micro_r = F.when(F.col("n") > 0, F.col("tp") / F.col("n")).otherwise(0.0)
    micro_f = F.when(micro_p + micro_r > 0, 2 * micro_p * micro_r / (micro_p + micro_r)).otherwise(0.0)
    def row(name, p, r, f):
        return F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"), F.col("n").alias("support"))

    summary = tot.select(
        F.explode(
            F.array(
                row("accuracy", acc, acc, acc),
                row("macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
                row("micro avg", micro_p, micro_r, micro_f),
                row("weighted avg", F.col("wp"), F.col("wr"), F.col("wf")),
            )
        ).alias("r")
    ).select("r.*")
    summary = summary.toDF("class", "precision", "recall", "f1", "support").withColumn("support", F.col("support").cast("bigint"))
    return classes.unionByName(summary)


def classification_report_job(spark: SparkSession, data_dir: str, classes: int = 10) -> DataFrame:
    return classification_report(decode_predictions_job(spark, data_dir, classes))


# Reference SQL (DuckDB) for the jobs above, over views named like the tables.
EMBEDDING_LABEL_ONE_HOT_SQL = """
SELECT vec_id, label, CASE WHEN label IS NOT NULL THEN list_transform(range(0, 10), lambda i: CASE WHEN i = label THEN 1 ELSE 0 END) END AS one_hot
FROM embeddings
"""

DECODE_PREDICTIONS_SQL = """
WITH s AS (SELECT vec_id, label, list_transform(embedding[1:10], lambda x: CAST(x AS DOUBLE)) AS sc FROM embeddings
           WHERE embedding IS NOT NULL AND len(embedding) >= 10),
e AS (SELECT *, list_transform(sc, lambda x: exp(x - list_max(sc))) AS ex, CAST(list_position(sc, list_max(sc)) - 1 AS INTEGER) AS predicted FROM s)
SELECT vec_id, label, list_transform(ex, lambda x: x / list_sum(ex)) AS probs, predicted, 'class_' || predicted AS class_name,
  ex[predicted + 1] / list_sum(ex) AS confidence
FROM e
"""


def normalize_rows(v: Column, channel_means: Sequence[float] | None = None) -> tuple[Column, Column, Column]:
    """(divided by 255, centred on the row mean or on per-channel means, min-max scaled)."""
    x = F.transform(v, lambda e: e.cast("double"))
    divided = F.transform(x, lambda e: e / F.lit(255.0))
    if channel_means:
        means = F.array(*[F.lit(float(m)) for m in channel_means])
        k = len(channel_means)
        centered = F.transform(x, lambda e, i: e - F.element_at(means, F.pmod(i, F.lit(k)) + 1))
    else:
        mean = F.aggregate(x, F.lit(0.0), lambda a, e: a + e) / F.size(x)
        centered = with_value(mean, lambda m: F.transform(x, lambda e: e - m))
    scale = lambda lo, hi: F.transform(x, lambda e: F.when(hi == lo, F.lit(0.0)).otherwise((e - lo) / (hi - lo)))
    minmax = with_value(F.array_min(x), lambda lo: with_value(F.array_max(x), lambda hi: scale(lo, hi)))
    return divided, centered, minmax


def image_normalize_job(spark: SparkSession, data_dir: str, channel_means: Sequence[float] | None = None) -> DataFrame:
    emb = read_table(spark, data_dir, "embeddings")
    d, c, m = normalize_rows(F.col("embedding"), channel_means)
    return emb.select("vec_id", d.alias("divided"), c.alias("centered"), m.alias("minmax"))


def write_vector_lines(vectors: DataFrame, folder: str, token_col: str = "token", vector_col: str = "vector") -> None:
    """``token v1 ... vn`` lines after a ``count dim`` header line (one header per folder)."""
    rows = vectors.where(F.col(vector_col).isNotNull())
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size(vector_col)).alias("d")).first()
    spark = vectors.sparkSession
    header = spark.createDataFrame([(f"{stats['n']} {stats['d'] or 0}",)], "value string")
    body = rows.select(
        F.concat_ws(" ", F.col(token_col), F.array_join(F.transform(F.col(vector_col), lambda x: x.cast("string")), " ", "null")).alias("value")
    )
    header.unionByName(body).write.mode("overwrite").text(folder)


def read_vector_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``token, vector`` from vector lines; the ``count dim`` header line is skipped."""
    raw = spark.read.text(folder).where(~F.col("value").rlike(r"^[0-9]+ [0-9]+$"))
    parts = F.split(F.col("value"), " ")
    return raw.select(
        F.element_at(parts, 1).alias("token"),
        F.transform(F.slice(parts, 2, F.size(parts) - 1), lambda s: s.try_cast("float")).alias("vector"),
    )


def attach_vectors(vocab: DataFrame, vectors: DataFrame) -> DataFrame:
    """Every vocabulary token with its vector (NULL when none) and whether it has one."""
    return vocab.join(vectors, "token", "left").select(
        "token", "id", F.col("vector").isNotNull().alias("has_vector"), "vector"
    )


def embedding_attach_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Vectors named after vocabulary tokens (embedding row ``k`` names the token with id
    ``k + 4``, rows past the vocabulary get their own names), written as vector lines, read
    back and attached to the vocabulary; the overlap counts go to a side output."""
    from quarry.plans.corpus import ENCODE_NWORDS, RESERVED, build_vocabulary, word_tokens
    from quarry.session import shared_folder

    vocab = build_vocabulary(word_tokens(read_table(spark, data_dir, "documents")), nwords=ENCODE_NWORDS)
    emb = read_table(spark, data_dir, "embeddings")
    named = emb.join(vocab.select("token", (F.col("id") - len(RESERVED)).cast("bigint").alias("vec_id")), "vec_id", "left")
    vectors = named.select(
        F.coalesce(F.col("token"), F.concat(F.lit("vec_"), F.col("vec_id").cast("string"))).alias("token"),
        F.col("embedding").alias("vector"),
    )
    root = out or shared_folder(spark, "vector-lines")
    write_vector_lines(vectors, f"{root}/vectors")
    attached = attach_vectors(vocab, read_vector_lines(spark, f"{root}/vectors")).cache()
    attached.agg(
        F.count(F.lit(1)).alias("vocabulary"), F.count_if("has_vector").alias("with_vector")
    ).write.mode("overwrite").parquet(f"{root}/overlap")
    return attached


def sequence_scores(df: DataFrame, probs_col: str, models: int = 2, length_penalty: float = 1.0, floor: float = 1e-6) -> DataFrame:
    """Ensemble sequence scores: a row's array holds ``models`` equal runs of per-token
    probabilities (model-major); tokens take the mean probability over models, and the score
    is the sum of log mean probabilities divided by length ** ``length_penalty``. Arrays whose
    length is not a multiple of ``models`` are skipped."""
    p = F.col(probs_col)
    n = F.floor(F.size(p) / F.lit(models)).cast("int")
    kept = df.where(p.isNotNull() & (F.size(p) > 0) & (F.pmod(F.size(p), F.lit(models)) == 0))

    def mean_prob(i):
        total = F.lit(0.0)
        for m in range(models):
            v = F.element_at(p, i + 1 + F.lit(m) * n).cast("double")
            total = total + F.greatest(F.coalesce(v, F.lit(floor)), F.lit(floor))
        return total / F.lit(float(models))

    token_probs = F.transform(F.sequence(F.lit(0), n - 1), mean_prob)
    logp = F.aggregate(token_probs, F.lit(0.0), lambda a, x: a + F.log(x))
    return kept.select(
        "vec_id", n.alias("length"), token_probs.alias("token_probs"), logp.alias("log_prob"),
        (logp / F.pow(n.cast("double"), F.lit(length_penalty))).alias("score"),
    )


def sequence_scores_job(spark: SparkSession, data_dir: str, length_penalty: float = 1.0) -> DataFrame:
    """Embedding rows read as two models' token probabilities (values scaled by 1/255)."""
    emb = read_table(spark, data_dir, "embeddings")
    scaled = emb.select("vec_id", F.transform("embedding", lambda x: F.least(x.cast("double") / 255.0, F.lit(1.0))).alias("probs"))
    return sequence_scores(scaled, "probs", 2, length_penalty)


POLAR_DISTANCE_SQL = """
WITH p AS (SELECT vec_id, CAST(embedding[1] AS DOUBLE) AS r1, CAST(embedding[2] AS DOUBLE) AS t1, CAST(embedding[3] AS DOUBLE) AS r2, CAST(embedding[4] AS DOUBLE) AS t2 FROM embeddings)
SELECT vec_id, sqrt((r1 * cos(t1) - r2 * cos(t2)) ** 2 + (r1 * sin(t1) - r2 * sin(t2)) ** 2) AS distance FROM p
"""
