"""Image-table jobs: a delimited image scan, shape conforming, seeded augmentation and
batched scoring with a user's model.

Images are flat pixel arrays (row-major, channels interleaved). Every pixel transform is an
index mapping written with Spark's higher-order array functions, so it runs JVM-side per
row; only the user-model scoring goes through Arrow batches to Python.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.arrays import with_value
from quarry.session import shared_folder, ship_package
from quarry.sources.tables import read_table

SIDE = 8
PIXELS = SIDE * SIDE


def image_header(width: int) -> str:
    return ",".join(["label", *[f"p{i}" for i in range(width)], "vec_id"])


def write_image_lines(images: DataFrame, folder: str, pixels_col: str = "embedding", width: int = PIXELS) -> None:
    """Images as ``label,p0,...,pN,vec_id`` lines, with a header line in each file; floats are written in
    the shortest text that reads back to the same float."""
    # NULL labels and pixels are written as empty fields, so every line keeps its width.
    values = F.array_join(F.transform(F.col(pixels_col), lambda x: x.cast("string")), ",", "")
    line = F.concat_ws(",", F.coalesce(F.col("label").cast("string"), F.lit("")), values, F.col("vec_id").cast("string"))
    rows = images.where(F.col(pixels_col).isNotNull()).select(line.alias(image_header(width)))
    # The line is one column to the writer, whose name it puts at the top of every file.
    rows.write.mode("overwrite").options(header=True, sep="\u0001", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(folder)


def scan_image_lines(spark: SparkSession, folder: str, height: int = SIDE, width: int = SIDE, channels: int = 1) -> DataFrame:
    """Labelled images from delimited lines; lines with another number of pixels are dropped."""
    n = height * width * channels
    raw = spark.read.text(folder).where(F.col("value") != image_header(n))
    parts = F.split(F.col("value"), ",")
    parsed = raw.select(parts.alias("p")).where(F.size("p") == n + 2)
    return parsed.select(
        F.element_at("p", -1).cast("bigint").alias("vec_id"),
        F.lit(height).alias("height"), F.lit(width).alias("width"), F.lit(channels).alias("channels"),
        F.transform(F.slice("p", 2, n), lambda s: s.try_cast("float")).alias("pixels"),
        F.element_at("p", 1).try_cast("int").alias("label"),
    )


def image_scan_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    folder = out or shared_folder(spark, "image-lines")
    write_image_lines(read_table(spark, data_dir, "embeddings"), folder)
    return scan_image_lines(spark, folder)


def _square(pixels_col: str = "embedding") -> Column:
    return F.col(pixels_col).isNotNull() & (F.size(pixels_col) == PIXELS)


def conform(pixels: Column, height: int = 4, width: int = 4, channels: int = 1, side: int = SIDE) -> Column:
    """Nearest-neighbour resize of a ``side`` x ``side`` grey image to ``height`` x ``width``,
    repeated over ``channels`` (interleaved per pixel), clipped to [0, 255]."""
    total = height * width * channels

    def at(k):
        cell = F.floor(k / F.lit(channels))
        r, c = F.floor(cell / F.lit(width)), F.pmod(cell, F.lit(width))
        src = F.floor(r * side / F.lit(height)) * side + F.floor(c * side / F.lit(width))
        v = F.element_at(pixels, (src + 1).cast("int"))
        return F.least(F.greatest(v, F.lit(0.0).cast("float")), F.lit(255.0).cast("float"))

    return F.transform(F.sequence(F.lit(0), F.lit(total - 1)), at)


def image_conform_job(spark: SparkSession, data_dir: str, height: int = 4, width: int = 4, channels: int = 1) -> DataFrame:
    emb = read_table(spark, data_dir, "embeddings").where(_square())
    return emb.select("vec_id", conform(F.col("embedding"), height, width, channels).alias("pixels"), "label")


def _unit(seed: int, *parts: Column) -> Column:
    """A repeatable uniform number in [0, 1) from a seeded hash of ``parts``."""
    h = F.xxhash64(*parts, F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def augment(pixels: Column, vec_id: Column, copy: Column, seed: int, side: int = SIDE) -> Column:
    """One augmented copy: rotation within +-10 degrees, zoom and shift within 10%, and a
    horizontal flip half the time, all drawn from (seed, vec_id, copy); samples outside the
    source take the nearest edge pixel."""
    angle = (_unit(seed, vec_id, copy, F.lit(1)) * 2 - 1) * math.radians(10)
    zoom = 1 + (_unit(seed, vec_id, copy, F.lit(2)) * 2 - 1) * 0.1
    dx = (_unit(seed, vec_id, copy, F.lit(3)) * 2 - 1) * 0.1 * side
    dy = (_unit(seed, vec_id, copy, F.lit(4)) * 2 - 1) * 0.1 * side
    flip = _unit(seed, vec_id, copy, F.lit(5)) < 0.5
    mid = (side - 1) / 2.0

    def at(k):
        r, c = F.floor(k / F.lit(side)), F.pmod(k, F.lit(side))
        c = F.when(flip, F.lit(side - 1) - c).otherwise(c)
        y, x = (r - mid - dy) / zoom, (c - mid - dx) / zoom
        sy = F.cos(angle) * y + F.sin(angle) * x + mid
        sx = -F.sin(angle) * y + F.cos(angle) * x + mid
        ry = F.least(F.greatest(F.round(sy), F.lit(0.0)), F.lit(float(side - 1)))
        rx = F.least(F.greatest(F.round(sx), F.lit(0.0)), F.lit(float(side - 1)))
        return F.element_at(pixels, (ry * side + rx + 1).cast("int"))

    return F.transform(F.sequence(F.lit(0), F.lit(side * side - 1)), at)


def image_augment_job(spark: SparkSession, data_dir: str, copies: int = 3, seed: int = 42) -> DataFrame:
    emb = read_table(spark, data_dir, "embeddings").where(_square())
    expanded = emb.select("vec_id", "label", "embedding", F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("copy"))
    return expanded.select(
        "vec_id", F.col("copy").cast("int"), "label",
        augment(F.col("embedding"), F.col("vec_id"), F.col("copy"), seed).alias("pixels"),
    )


def linear_model_loader(width: int = PIXELS) -> Callable[[], Callable[[np.ndarray], np.ndarray]]:
    """A loader for the check model: score = sum_i x_i * (i + 1) / width, bias 0."""

    def load():
        w = (np.arange(width, dtype=np.float64) + 1.0) / width
        return lambda batch: batch @ w

    return load


_MODELS: dict[str, Callable] = {}


def worker_model(name: str, load_model: Callable[[], Callable]) -> Callable:
    """The model called ``name``, loaded when a worker first asks for it; only the last one stays."""
    if name not in _MODELS:
        _MODELS.clear()
        _MODELS[name] = load_model()
    return _MODELS[name]


def batch_predict(df: DataFrame, array_col: str, load_model: Callable[[], Callable], width: int, batch_size: int = 256) -> DataFrame:
    """Score ``array_col`` with a user's model in stacked batches of ``batch_size`` rows.

    The model is loaded once per Python worker and cached; each Arrow batch is cut into
    fixed-size slices of one shape. Rows that are NULL or of another length score NULL, so
    results do not depend on batch size or partitioning.
    """
    ship_package(df.sparkSession)
    name = uuid.uuid4().hex

    def run(batches):
        # Imported, so that the models outlive a task of the worker.
        from quarry.plans.images import worker_model

        model = worker_model(name, load_model)
        for pdf in batches:
            scores = np.full(len(pdf), np.nan)
            ok = np.array([v is not None and len(v) == width for v in pdf[array_col]], dtype=bool)
            idx = np.flatnonzero(ok)
            for start in range(0, len(idx), batch_size):
                part = idx[start:start + batch_size]
                stacked = np.stack([np.asarray(pdf[array_col].iloc[i], dtype=np.float64) for i in part])
                scores[part] = model(stacked)
            yield pd.DataFrame({"vec_id": pdf["vec_id"], "score": scores})

    out = df.select("vec_id", array_col).mapInPandas(run, "vec_id bigint, score double")
    return out.withColumn("score", F.when(~F.isnan("score"), F.col("score")))


def embedding_batch_predict_job(spark: SparkSession, data_dir: str, batch_size: int = 256) -> DataFrame:
    emb = read_table(spark, data_dir, "embeddings")
    return batch_predict(emb, "embedding", linear_model_loader(), PIXELS, batch_size)


def corpus_loss(df: DataFrame, scores_col: str = "embedding", label_col: str = "label", smoothing: float = 0.1) -> DataFrame:
    """Mean cross-entropy in bits per token, plain and label-smoothed, from log-softmax."""
    s = F.transform(F.col(scores_col), lambda x: x.cast("double"))
    v = F.size(scores_col)
    kept = df.where(
        F.col(label_col).isNotNull() & F.col(scores_col).isNotNull() & (v > 0) & (F.col(label_col) >= 0) & (F.col(label_col) < v)
    ).select(s.alias("s"), F.col(label_col).alias("y"), v.alias("v"))
    top = F.array_max("s")
    lse = with_value(top, lambda t: t + F.log(F.aggregate("s", F.lit(0.0), lambda a, x: a + F.exp(x - t))))
    logp = with_value(lse, lambda total: F.transform("s", lambda x: x - total))
    per = kept.select(logp.alias("lp"), "y", "v").select(
        (-F.element_at("lp", F.col("y") + 1)).alias("nll"), F.aggregate("lp", F.lit(0.0), lambda a, x: a + x).alias("sum_lp"), "v"
    )
    smoothed = (1 - smoothing) * F.col("nll") - (F.lit(smoothing) / F.col("v")) * F.col("sum_lp")
    return per.agg(
        F.count(F.lit(1)).alias("tokens"),
        (F.avg("nll") / math.log(2)).alias("loss_bits"),
        (F.avg(smoothed) / math.log(2)).alias("smoothed_bits"),
    )


def corpus_loss_job(spark: SparkSession, data_dir: str, smoothing: float = 0.1) -> DataFrame:
    return corpus_loss(read_table(spark, data_dir, "embeddings"), smoothing=smoothing)


EMBEDDING_BATCH_PREDICT_SQL = """
SELECT vec_id, CASE WHEN embedding IS NOT NULL AND len(embedding) = 64
  THEN list_sum(list_transform(embedding, lambda x, i: CAST(x AS DOUBLE) * i / 64.0)) END AS score
FROM embeddings
"""

IMAGE_CONFORM_SQL = """
SELECT vec_id, list_transform(range(0, 16), lambda k: CAST(least(greatest(embedding[CAST(floor(floor(k / 4) * 8 / 4) * 8 + floor((k % 4) * 8 / 4) AS BIGINT) + 1], 0), 255) AS FLOAT)) AS pixels, label
FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) = 64
"""
