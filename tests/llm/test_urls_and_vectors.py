"""URL verdicts and embedding groups, on small rows that are made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np

from quarry.llm.url_models import judge_urls
from quarry.llm.vector_graph import similar_vectors


def test_rules_decide_and_models_judge_the_rest(spark):
    urls = [f"http://a{i}.org/good/{i}" for i in range(60)] + [f"http://b{i}.com/de/spam-{i}" for i in range(60)]
    urls += ["http://X.ORG", "no url", None, "http://c.net/good/7", "http://c.net/de/spam-7", "http://www.example.org/en/12?q"]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert got[0].rule == "org/" and got[0].verdict == "allow" and got[60].verdict == "block"
    assert (got[120].host, got[120].path, got[120].rule) == ("x.org", "", None)
    assert [(got[i].host, got[i].path) for i in (121, 122)] == [("", "")] * 2
    assert (got[123].verdict, got[124].verdict) == ("allow", "block") and got[125].rule == "example.org/en/1"
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_differences_come_from_exact_counts(spark):
    rng = np.random.default_rng(1)
    urls = [f"http://a.{'org' if i % 2 else 'com/de'}/{rng.bytes(40).hex()}" for i in range(12_000)] + ["http://c.net/" + rng.bytes(8).hex() for _ in range(20)]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in judge_urls(table).collect()}
    kept_out = {r.page_id for r in table.where("pmod(xxhash64(url), 5) = 0").collect()}
    counts = [Counter(), Counter()]
    for i, url in enumerate(urls[:12_000]):
        if i not in kept_out:
            framed = f"\2{url}\3"
            counts[i % 2].update(framed[j : j + k] for k in range(1, 6) for j in range(len(framed) - k + 1))
    for i in range(12_000, 12_020):
        framed, difference = f"\2{urls[i]}\3", 0.0
        for sign, seen in zip((-1, 1), counts):
            total = sum(n for s, n in seen.items()) / 5
            for j in range(len(framed)):
                likely = 1 / 256
                for k in range(min(j, 4) + 1):
                    context = seen[framed[j - k : j]] if k else total
                    likely = (min(seen[framed[j - k : j + 1]], context) + 2 * likely) / (context + 2)
                difference += sign * np.log(likely) / len(framed)
        assert abs(got[i].difference - difference) < 1e-9


def test_vector_groups_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 16))
    x[100:140] = x[0] + rng.normal(size=(40, 16)) * 0.05
    x[140] = x[1]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0])]
    got = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, vector array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert [got[i].n_links for i in range(300)] == (near.sum(axis=1) - 1).tolist()
    assert got[139].component_id == 0 and got[140].component_id == 1 and not got[140].kept
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(900, 905))
    assert similar_vectors(spark.createDataFrame([], "vec_id long, vector array<double>")).count() == 0


def test_large_groups_do_not_hide_lost_pairs(spark):
    rng = np.random.default_rng(7)
    groups = np.repeat(rng.normal(size=(12, 32)), 400, axis=0) + rng.normal(size=(4800, 32)) * 0.05
    first = rng.normal(size=(600, 32))
    x = np.concatenate([groups, first, first + rng.normal(size=first.shape) * 0.4])
    got = {r.vec_id: r.n_links for r in similar_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = np.array([got[i] for i in range(len(x))])
    pairs = np.flatnonzero(true == 1)
    assert len(pairs) > 500 and found[pairs].mean() >= 0.98 and (found <= true).all()
    assert (found[4800:5400] == found[5400:]).all()
