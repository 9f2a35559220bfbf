"""Image jobs, batch scoring and the token loss against DuckDB or plain Python."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, duck
from quarry.plans import images as I


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [(I.image_conform_job, I.IMAGE_CONFORM_SQL), (I.embedding_batch_predict_job, I.EMBEDDING_BATCH_PREDICT_SQL)],
                         ids=["conform", "batch_predict"])
def test_matches_sql(spark, request, folder, job, sql):
    data = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data), sql, data)


def test_batch_size_does_not_matter(spark, sf001):
    a = I.embedding_batch_predict_job(spark, sf001, batch_size=7)
    b = I.embedding_batch_predict_job(spark, sf001, batch_size=1000)
    j = a.join(b.withColumnRenamed("score", "s2"), "vec_id")
    assert j.count() == a.count() and j.where(~F.col("score").eqNullSafe(F.col("s2"))).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_image_scan_round_trip(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = duck(data).execute("SELECT vec_id, embedding, label FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) = 64").fetchall()
    got = {r["vec_id"]: (list(r["pixels"]), r["label"], r["height"], r["width"], r["channels"]) for r in I.image_scan_job(spark, data).collect()}
    assert set(got) == {r[0] for r in rows}
    for vec_id, emb, label in rows:
        pix, lab, h, w, c = got[vec_id]
        assert (h, w, c) == (8, 8, 1) and lab == label
        assert np.array_equal(np.asarray(pix, dtype=np.float32), np.asarray(emb, dtype=np.float32))


def test_every_image_file_has_a_header(spark, tmp_path):
    images = spark.createDataFrame([(i, [0.1, None], i % 2 or None) for i in range(6)], "vec_id long, embedding array<float>, label int")
    I.write_image_lines(images.repartition(3), str(tmp_path / "lines"), width=2)
    files = [f.read_text().splitlines() for f in sorted((tmp_path / "lines").glob("part-*"))]
    assert len(files) == 3 and all(lines[0] == "label,p0,p1,vec_id" for lines in files)
    assert sorted(x for lines in files for x in lines[1:])[:2] == [",0.1,,0", ",0.1,,2"]


def test_augment_is_repeatable_and_bounded(spark, sf001):
    a = I.image_augment_job(spark, sf001, copies=3, seed=5)
    b = I.image_augment_job(spark, sf001, copies=3, seed=5)
    n = spark.read.parquet(f"{sf001}/embeddings.parquet").where(F.size("embedding") == 64).count()
    assert a.count() == 3 * n
    j = a.join(b.withColumnRenamed("pixels", "p2"), ["vec_id", "copy"])
    assert j.where(F.col("pixels") != F.col("p2")).count() == 0
    src = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding")
    # Every augmented pixel is one of the source image's pixels (nearest-neighbour sampling).
    check = a.join(src, "vec_id").where(F.size(F.array_except("pixels", "embedding")) > 0)
    assert check.count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_corpus_loss_matches_python(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = duck(data).execute("SELECT embedding, label FROM embeddings").fetchall()
    nll, sm = [], []
    for emb, y in rows:
        if y is None or emb is None or len(emb) == 0 or not (0 <= y < len(emb)):
            continue
        s = np.asarray(emb, dtype=np.float64)
        lp = s - (s.max() + np.log(np.exp(s - s.max()).sum()))
        nll.append(-lp[y])
        sm.append(0.9 * -lp[y] - (0.1 / len(s)) * lp.sum())
    got = I.corpus_loss_job(spark, data).first()
    assert got["tokens"] == len(nll)
    assert math.isclose(got["loss_bits"], np.mean(nll) / math.log(2), rel_tol=1e-9)
    assert math.isclose(got["smoothed_bits"], np.mean(sm) / math.log(2), rel_tol=1e-9)


def test_model_is_loaded_once_per_worker(spark, tmp_path):
    folder = str(tmp_path)

    def load():
        import os
        import tempfile

        tempfile.mkstemp(prefix=f"{os.getpid()}-", dir=folder)
        return lambda batch: batch.sum(axis=1)

    df = spark.range(64).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0), F.lit(2.0)).alias("v")).repartition(32)
    assert {r.score for r in I.batch_predict(df, "v", load, 2).collect()} == {3.0}
    workers = [name.split("-")[0] for name in os.listdir(folder)]
    assert len(workers) == len(set(workers))
