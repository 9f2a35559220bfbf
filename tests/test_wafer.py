"""Wafer screening against small tables and plain Python."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from quarry.operators import screening as S
from quarry.operators.nested import nested_models
from quarry.plans import wafer as W
from table_checks import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [(W.yield_pareto_job, W.WAFER_YIELD_PARETO_SQL), (W.zone_comparison_job, W.WAFER_ZONE_COMPARISON_SQL)])
def test_matches_sql(spark, request, folder, job, sql):
    data = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data), sql, data)


def test_all_correlated_pairs_are_listed(spark):
    names = ["a", "b", "c", "d"]
    order = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "test_name string, seq int")
    alike = {"a", "b", "c"}
    cells = [(x, y, 1.0 if x == y or {x, y} <= alike else -1.0) for x in names for y in names]
    matrix = spark.createDataFrame(cells, "col_a string, col_b string, corr double")
    pairs = {(r.col_a, r.col_b) for r in S.correlated_pairs(matrix, order).collect()}
    assert pairs == {("a", "b"), ("a", "c"), ("b", "c")}
    verdicts = {r.test_name: r.because_of for r in S.prune_correlated(matrix, order).collect()}
    assert verdicts == {"a": None, "b": "a", "c": "a", "d": None}


def test_spearman_matrix_matches_pandas(spark, sf001):
    screened = W.screen(spark, sf001)
    names = screened.kept[:6]
    expected = screened.rows.select(*names).toPandas().astype(float).fillna(0.0).corr(method="spearman")
    got = {(r.col_a, r.col_b): r.corr for r in W.spearman_matrix_job(spark, sf001).collect()}
    for a in names:
        for b in names:
            assert abs(got[a, b] - expected.loc[a, b]) < 1e-9


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def wafer(folder):
    return pd.read_parquet(f"{folder}/wafer_tests.parquet")


@pytest.fixture(scope="module")
def candidates(folder, wafer):
    order = pd.read_parquet(f"{folder}/test_order.parquet").sort_values("seq")
    return [n for n in order.test_name if n in wafer.columns]


def test_screening_finds_empty_and_constant_tests(spark, tmp_path, folder, wafer, candidates):
    found = {r.test_name: (r.non_null, r.reason) for r in W.column_screening_job(spark, folder, out=str(tmp_path)).collect()}
    rows = wafer[candidates].astype(float).dropna(how="all")
    reason = lambda c: "empty" if c.isna().all() else "constant" if c.nunique(dropna=False) == 1 else None
    assert found == {n: (rows[n].notna().sum(), reason(rows[n])) for n in candidates}
    kept = [n for n in candidates if found[n][1] is None]
    screened = spark.read.parquet(str(tmp_path / "screened"))
    assert screened.columns == [*W.ID_COLS, *kept] and screened.count() == len(rows)
    dropped = {r.test_name: r.reason for r in spark.read.parquet(str(tmp_path / "dropped")).collect()}
    assert dropped == {n: r for n, (_, r) in found.items() if r}


def test_correlations_and_regressions_match_pandas(spark, folder, wafer):
    for r in W.group_correlation_job(spark, folder).collect():
        both = wafer[wafer.wafer_id.isna() if r.wafer_id is None else wafer.wafer_id == r.wafer_id][["t_001", "t_002"]].astype(float).dropna()
        assert r.n == len(both) and (r.corr is None or r.corr == pytest.approx(both.t_001.corr(both.t_002)))
    for r in W.pair_regression_job(spark, folder).collect():
        both = wafer[[r.x_test, r.y_test]].astype(float).dropna()
        slope, intercept = np.polyfit(both[r.x_test], both[r.y_test], 1)
        assert (r.n, r.slope, r.intercept) == (len(both), pytest.approx(slope, abs=1e-9), pytest.approx(intercept, abs=1e-6))
        assert r.r2 == pytest.approx(both[r.x_test].corr(both[r.y_test]) ** 2, abs=1e-9)


def test_box_numbers_and_histogram_match_numpy(spark, folder, wafer):
    wafer = wafer.assign(verdict=np.where(wafer.bin >= 170, "FAIL", "PASS"))
    values = wafer[wafer.t_001.notna()]
    named = values.merge(pd.read_parquet(f"{folder}/bin_categories.parquet"), on="bin")
    boxes = {(r.category, r.verdict): tuple(r)[2:] for r in W.bin_box_stats_job(spark, folder).collect()}
    assert set(boxes) == set(named.groupby(["category", "verdict"]).groups)
    for key, group in named.groupby(["category", "verdict"]):
        x = group.t_001.to_numpy()
        q1, median, q3 = np.quantile(x, [0.25, 0.5, 0.75])
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        expected = (len(x), q1, median, q3, x[x >= low].min(), x[x <= high].max(), ((x < low) | (x > high)).sum())
        assert boxes[key] == pytest.approx(expected)
    bins = {}
    for r in W.test_histogram_job(spark, folder).orderBy("bin_no").collect():
        bins.setdefault(r.verdict, []).append(r["count"])
    span = (values.t_001.min(), values.t_001.max())
    assert bins == {v: np.histogram(g.t_001, 20, span)[0].tolist() for v, g in values.groupby("verdict")}


def test_densities_follow_each_wafers_normal_fit(spark, folder, wafer):
    fits = wafer.groupby("wafer_id").t_001.agg(["mean", "std"])
    rows = [r for r in W.test_density_job(spark, folder).collect() if r.density is not None]
    assert len(rows) == (wafer.t_001.notna() & wafer.wafer_id.notna()).sum()
    for r in rows[:500]:
        mean, std = fits.loc[r.wafer_id]
        assert r.density == pytest.approx(np.exp(-(((r.value - mean) / std) ** 2) / 2) / (std * np.sqrt(2 * np.pi)))


def test_bins_are_indexed_by_frequency(spark, folder, wafer):
    counts = sorted(((-n, b) for b, n in wafer.bin.value_counts().items()))
    assert sorted((r.label_index, r.bin, r.rows) for r in W.bin_index_job(spark, folder).collect()) == [(i, b, -n) for i, (n, b) in enumerate(counts)]


def test_split_depends_on_the_device_only(spark, folder, wafer):
    sides = W.train_test_split_job(spark, folder).toPandas()
    assert len(sides) == len(wafer) and set(sides.split) == {"train", "test"}
    assert (sides.groupby("device_id").split.nunique() == 1).all()
    assert 0.6 < (sides.drop_duplicates("device_id").split == "train").mean() < 0.8


def test_largest_correlations_come_first(spark):
    order = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "test_name string, seq int")
    cells = [("a", "b", 0.5), ("b", "a", 0.5), ("a", "c", -0.9), ("c", "a", -0.9), ("b", "c", None), ("a", "a", 1.0)]
    matrix = spark.createDataFrame(cells, "col_a string, col_b string, corr double")
    assert [tuple(r) for r in S.top_correlations(matrix, order).orderBy("rank").collect()] == [(1, "a", "c", -0.9), (2, "a", "b", 0.5)]


def held_out(spark, folder):
    return {r.device_id for r in W.train_test_split_job(spark, folder).where("split = 'test'").collect()}


def test_linear_models_predict_held_out_devices(spark, sf001):
    spread = pd.read_parquet(f"{sf001}/wafer_tests.parquet").t_003.std()
    for job in (W.elastic_net_job, W.ridge_job):
        rows = job(spark, sf001).toPandas()
        assert len(rows) and set(rows.device_id) <= held_out(spark, sf001)
        assert np.sqrt(((rows.actual - rows.prediction) ** 2).mean()) < spread
    again = W.model_round_trip_job(spark, sf001).toPandas()
    assert len(again) and (again.prediction == again.prediction_before).all()
    ranked = W.coefficient_ranking_job(spark, sf001).orderBy("rank").toPandas()
    assert ranked["rank"].tolist() == list(range(1, len(ranked) + 1)) and ranked.coefficient.abs().is_monotonic_decreasing
    assert "t_003" not in set(ranked.test_name)


def test_classifiers_label_held_out_devices(spark, sf001):
    for job, actual, predicted in ((W.bin_forest_job, "bin", "predicted_bin"), (W.array_logistic_job, "label", "predicted"), (W.dense_classify_job, "label", "predicted")):
        rows = job(spark, sf001).toPandas()
        assert len(rows) and set(rows.device_id) <= held_out(spark, sf001)
        assert set(rows[predicted]) <= set(rows[actual])


def test_features_hold_the_screened_tests_in_order(spark, sf001):
    table = pd.read_parquet(f"{sf001}/wafer_tests.parquet").drop_duplicates("device_id", keep=False).set_index("device_id")
    kept = [r.test_name for r in W.column_screening_job(spark, sf001).where("kept").orderBy("seq").collect()]
    rows = [r for r in W.assemble_features_job(spark, sf001).collect() if r.device_id in table.index]
    assert rows
    for r in rows[:200]:
        assert r.label == table.bin[r.device_id]
        assert r.features == pytest.approx(table.loc[r.device_id, kept].astype(float).fillna(0).tolist())


def test_each_test_is_modelled_from_earlier_ones(spark, sf001):
    rows = W.regress_each_test_job(spark, sf001, limit=3).toPandas()
    assert sorted(rows.n_features) == [2, 3, 4] and (rows.rmse >= 0).all() and (rows.r2 <= 1).all()


def test_each_test_is_reduced_for_a_reason(spark, sf001):
    rows = {r.test_name: r for r in W.test_reduction_job(spark, sf001).collect()}
    sc = W.screen(spark, sf001)
    assert {n: s for n, s in sc.candidates} == {n: r.seq for n, r in rows.items()}
    copies = {r.test_name: r.because_of for r in W.prune_correlated_job(spark, sf001).where("dropped").collect()}
    assert {n: r.because_of for n, r in rows.items() if r.decision == "correlated"} == copies
    left = [c for c in sc.kept if c not in copies]
    assert [rows[c].decision for c in left] == ["measured"] * 2 + ["modelled"] * (len(left) - 2)
    assert [rows[c].n_features for c in left[2:]] == list(range(2, len(left)))
    # A test with a single value has nothing to explain, so its r2 is NULL.
    assert all(rows[c].rmse >= 0 and (rows[c].r2 is None or rows[c].r2 <= 1) for c in left[2:])


def test_nested_models_equal_direct_fits(spark, sf001):
    """With enough iterations, both ways reach the same model."""
    sc = W.screen(spark, sf001)
    rows = sc.all_rows.withColumn("train", W.M.split_column("device_id", W.SPLIT_SEED) == "train")
    models = {r.target: r for r in nested_models(rows, sc.kept, sweeps=500).collect()}
    assert sorted(models) == list(range(2, len(sc.kept)))
    for place in (2, len(sc.kept) - 1):
        train, test = W._with_split(W._target_rows(sc, sc.kept[place], sc.kept[:place]))
        direct = W.M.regression_metrics(W._fit_linear(train, **{**W.ELASTIC_NET, "maxIter": 500}).transform(test), "actual")
        assert models[place].rmse == pytest.approx(direct["rmse"], rel=0.01) and models[place].r2 == pytest.approx(direct["r2"], abs=0.01)
    assert nested_models(rows, sc.kept[:2]).count() == 0


def test_distinct_values_of_all_columns(spark):
    rows = spark.createDataFrame([(1.0, None, 0.0), (1.0, None, -0.0), (2.0, None, 7.0), (None, None, 7.0)], "a double, b double, c double")
    assert S.distinct_values(rows, ["c", "a", "b"]) == {"c": 2, "a": 2, "b": 0}
    assert S.distinct_values(rows, []) == {}
