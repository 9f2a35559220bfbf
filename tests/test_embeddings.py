"""Embedding jobs against DuckDB or plain Python, and BLEU, prefixes and length filters."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

import pytest

from pyspark.sql import functions as F

from table_checks import assert_same_rows, duck
from quarry.plans import corpus as C
from quarry.plans import embeddings as E


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(E.label_one_hot_job, E.EMBEDDING_LABEL_ONE_HOT_SQL), (E.decode_predictions_job, E.DECODE_PREDICTIONS_SQL),
     (C.pair_length_filter_job, C.PAIR_LENGTH_FILTER_SQL)],
    ids=["one_hot", "decode_predictions", "pair_length_filter"],
)
def test_matches_sql(spark, request, folder, job, sql):
    data = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data), sql, data)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_vector_math_matches_python(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = duck(data).execute("SELECT vec_id, embedding FROM embeddings").fetchall()
    want = {}
    for vec_id, v in rows:
        if v is None:
            want[vec_id] = (None, None, None, None)
            continue
        norm = math.sqrt(sum(x * x for x in v if x is not None))
        act = [None if x is None else math.tanh(x / 255.0) for x in v]
        sh = [None if x is None else x + 1.0 for x in v]
        want[vec_id] = (norm, act, sh, [None if x is None else float(x) for x in v])
    got = {r["vec_id"]: (r["l2_norm"], r["activated"], r["shifted"], r["parsed"]) for r in E.vector_math_job(spark, data).collect()}
    assert got.keys() == want.keys()
    for k, (g, w) in ((k, (got[k], want[k])) for k in want):
        if w[0] is None:
            assert g == w
            continue
        assert math.isclose(g[0], w[0], rel_tol=1e-9)
        for ga, wa, tol in ((g[1], w[1], 1e-9), (g[2], w[2], 1e-9), (g[3], w[3], 1e-6)):
            assert len(ga) == len(wa)
            for x, y in zip(ga, wa):
                assert (x is None and y is None) or math.isclose(x, y, rel_tol=tol, abs_tol=1e-7)


def _python_report(pairs):
    classes = sorted({t for t, _ in pairs} | {p for _, p in pairs})
    out = {}
    for c in classes:
        tp = sum(1 for t, p in pairs if t == c and p == c)
        sup = sum(1 for t, _ in pairs if t == c)
        pred = sum(1 for _, p in pairs if p == c)
        pr = tp / pred if pred else 0.0
        rc = tp / sup if sup else 0.0
        out[str(c)] = (pr, rc, 2 * pr * rc / (pr + rc) if pr + rc else 0.0, sup)
    n = len(pairs)
    acc = sum(1 for t, p in pairs if t == p) / n
    out["accuracy"] = (acc, acc, acc, n)
    vals = [out[str(c)] for c in classes]
    out["macro avg"] = (*[sum(v[i] for v in vals) / len(vals) for i in range(3)], n)
    out["micro avg"] = (acc, acc, acc, n)
    out["weighted avg"] = (*[sum(v[i] * v[3] for v in vals) / n for i in range(3)], n)
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_classification_report_matches_python(spark, request, folder):
    data = request.getfixturevalue(folder)
    preds = [(r["label"], r["predicted"]) for r in E.decode_predictions_job(spark, data).collect() if r["label"] is not None]
    want = _python_report(preds)
    got = {r["class"]: (r["precision"], r["recall"], r["f1"], r["support"]) for r in E.classification_report_job(spark, data).collect()}
    assert got.keys() == want.keys()
    for k in want:
        for x, y in zip(got[k], want[k]):
            assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12), (k, got[k], want[k])


def _python_bleu(pairs, order=4):
    import re

    tok = lambda s: re.findall(r"[^\W_]+", (s or "").lower())  # close to letters/marks/digits for this data
    m, t = Counter(), Counter()
    c = r = 0
    for h, ref in pairs:
        h, ref = tok(h), tok(ref)
        c, r = c + len(h), r + len(ref)
        for n in range(1, order + 1):
            hg = Counter(tuple(h[i:i + n]) for i in range(len(h) - n + 1))
            rg = Counter(tuple(ref[i:i + n]) for i in range(len(ref) - n + 1))
            m[n] += sum(min(v, rg[g]) for g, v in hg.items())
            t[n] += sum(hg.values())
    p = [m[n] / t[n] if t[n] else 0.0 for n in range(1, order + 1)]
    bp = 1.0 if c >= r else math.exp(1 - r / c)
    return (0.0 if min(p) == 0 else 100 * bp * math.exp(sum(math.log(x) for x in p) / order)), p


def test_bleu_example(spark):
    pairs = spark.createDataFrame([(1, 1, "a b c d", "a b c d e")], "conv_id bigint, pair_no int, source string, target string")
    assert math.isclose(C.corpus_bleu(pairs).first()["bleu"], 77.8801, abs_tol=1e-4)


def test_bleu_matches_python(spark, sf001):
    pairs, _ = C.turn_pairs(spark.read.parquet(f"{sf001}/conversations.parquet"))
    got = C.corpus_bleu(pairs).first()
    bleu, p = _python_bleu([(r["source"], r["target"]) for r in pairs.collect()])
    assert math.isclose(got["bleu"], bleu, rel_tol=1e-9, abs_tol=1e-9)
    assert all(math.isclose(got[f"p{n + 1}"], p[n], rel_tol=1e-9) for n in range(4))


def test_prefix_examples_match_python(spark, sf001):
    enc = {r["doc_id"]: r["ids"][:-1] for r in C.encode_job(spark, sf001).collect()}
    want = set()
    for d, s in enc.items():
        for k in range(2, min(len(s), 20) + 1):
            want.add((d, k, tuple([0] * (20 - k) + s[: k - 1]), s[k - 1]))
    got = {(r["doc_id"], r["prefix_len"], tuple(r["inputs"]), r["label"]) for r in C.prefix_examples_job(spark, sf001).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_image_normalize_matches_python(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = duck(data).execute("SELECT vec_id, embedding FROM embeddings").fetchall()
    got = {r["vec_id"]: (r["divided"], r["centered"], r["minmax"]) for r in E.image_normalize_job(spark, data).collect()}
    for vec_id, v in rows:
        if v is None or any(x is None for x in v):
            continue
        mean = sum(v) / len(v) if v else 0.0
        lo, hi = (min(v), max(v)) if v else (0.0, 0.0)
        want = ([x / 255.0 for x in v], [x - mean for x in v], [0.0 if hi == lo else (x - lo) / (hi - lo) for x in v])
        for ga, wa in zip(got[vec_id], want):
            assert len(ga) == len(wa) and all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(ga, wa))


def test_embedding_attach_round_trip(spark, sf001):
    from quarry.plans import corpus as Cp

    got = E.embedding_attach_job(spark, sf001)
    vocab = Cp.build_vocabulary(Cp.word_tokens(spark.read.parquet(f"{sf001}/documents.parquet")), nwords=Cp.ENCODE_NWORDS)
    assert got.count() == vocab.count()
    emb = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    for r in got.collect():
        want = emb.get(r["id"] - 4) if r["id"] >= 4 else None
        if want is None:
            assert not r["has_vector"]
        else:
            # Made-up vectors are the embedding rows; NULL elements read back as NULL.
            assert r["has_vector"] and len(r["vector"]) == len(want)
            assert all((a is None and b is None) or np.float32(a) == np.float32(b) for a, b in zip(r["vector"], want))


def test_sequence_scores_match_python(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    got = {r["vec_id"]: r for r in E.sequence_scores_job(spark, sf001, length_penalty=0.5).collect()}
    for r in rows:
        v = r["embedding"]
        if v is None or len(v) == 0 or len(v) % 2:
            assert r["vec_id"] not in got
            continue
        n = len(v) // 2
        probs = [min((x if x is not None else 0.0) / 255.0, 1.0) for x in v]
        mean = [(max(probs[i], 1e-6) + max(probs[i + n], 1e-6)) / 2 for i in range(n)]
        lp = sum(math.log(m) for m in mean)
        g = got[r["vec_id"]]
        assert g["length"] == n and math.isclose(g["log_prob"], lp, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(g["score"], lp / n ** 0.5, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_polar_distances_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(E.polar_distance_job(spark, data), E.POLAR_DISTANCE_SQL, data)


def test_polar_distance_of_opposite_points(spark):
    row = spark.range(1).select(E.polar_distance(F.lit(1.0), F.lit(0.0), F.lit(1.0), F.lit(math.pi)).alias("a"), E.polar_distance(F.lit(-1.0), F.lit(0.0), F.lit(1.0), F.lit(0.0)).alias("b")).first()
    assert row.a == pytest.approx(2.0) and row.b == 2.0
