"""Wafer probe-test jobs: screening a wide test table, correlations, box and histogram
numbers, and MLlib models that predict bins or one test from the others.

The wide table has one row per tested die and a ``t_nnn`` column per test; ``test_order``
lists the tests to keep, in test order. Screening drops empty and constant tests in one
aggregate; every model reads the screened tests in that order with NULL and NaN as 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import aggregates as A
from quarry.operators import models as M
from quarry.operators import screening as S
from quarry.operators.nested import nested_models
from quarry.session import shared_folder
from quarry.sources.files import delimited_export, libsvm_export, libsvm_scan
from quarry.sources.tables import read_table

ID_COLS = ("device_id", "wafer_id", "bin", "source_file")
FAIL_BIN = 170
SPLIT_SEED = 42


@dataclass
class Screened:
    """The candidate tests of a wide table, their screening result, and the kept tests."""

    rows: DataFrame  # id columns plus candidate tests as doubles (NaN as NULL), empty rows dropped
    all_rows: DataFrame  # the same columns for every input row
    candidates: list[tuple[str, int]]
    report: DataFrame  # test_name, seq, non_null, kept, reason
    kept: list[str]


def screen(spark: SparkSession, data_dir: str) -> Screened:
    wafer = read_table(spark, data_dir, "wafer_tests")
    order = read_table(spark, data_dir, "test_order")
    candidates = S.ordered_candidates(wafer, order)
    names = [n for n, _ in candidates]
    typed = S.cast_candidates(wafer, names, keep=ID_COLS)
    rows = S.drop_empty_rows(typed, names)
    profile = S.screen_reason(S.profile_columns(rows, names))
    seqs = spark.createDataFrame(candidates, "test_name string, seq int")
    report = profile.join(F.broadcast(seqs), profile["column"] == seqs["test_name"]).select(
        "test_name", "seq", "non_null", "kept", "reason"
    )
    # The profile holds one row per test: its verdicts are metadata for the driver.
    verdict = {r["test_name"]: r["kept"] for r in report.collect()}
    kept = [n for n in names if verdict[n]]
    return Screened(rows, typed, candidates, report, kept)


def kept_order(spark: SparkSession, sc: Screened) -> DataFrame:
    seq = dict(sc.candidates)
    return spark.createDataFrame([(n, seq[n]) for n in sc.kept], "test_name string, seq int")


def column_screening_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Screening report; writes the screened table and the dropped tests with their reason."""
    sc = screen(spark, data_dir)
    target = out or shared_folder(spark, "wafer-screening")
    sc.rows.select(*ID_COLS, *sc.kept).write.mode("overwrite").parquet(f"{target}/screened")
    sc.report.where(~F.col("kept")).select("test_name", "seq", "reason").write.mode("overwrite").parquet(f"{target}/dropped")
    return sc.report


def spearman_matrix(spark: SparkSession, sc: Screened) -> DataFrame:
    return S.spearman_long(spark, sc.rows, sc.kept)


def spearman_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spearman_matrix(spark, screen(spark, data_dir))


def prune_correlated_job(spark: SparkSession, data_dir: str, threshold: float = 1.0, out: str | None = None) -> DataFrame:
    """Which screened tests repeat an earlier one; writes the pruned table and the pairs."""
    sc = screen(spark, data_dir)
    order = kept_order(spark, sc)
    matrix = spearman_matrix(spark, sc)
    result = S.prune_correlated(matrix, order, threshold)
    target = out or shared_folder(spark, "wafer-pruned")
    # The verdicts are one row per test, read on the driver to choose the columns to keep.
    dropped = {r.test_name for r in result.where("dropped").select("test_name").collect()}
    remaining = [c for c in sc.kept if c not in dropped]
    sc.rows.select(*ID_COLS, *remaining).write.mode("overwrite").parquet(f"{target}/pruned")
    delimited_export(S.correlated_pairs(matrix, order, threshold).select("col_a", "col_b"), f"{target}/pairs")
    return result


def top_correlations_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    sc = screen(spark, data_dir)
    return S.top_correlations(spearman_matrix(spark, sc), kept_order(spark, sc), n)


def group_correlation_job(spark: SparkSession, data_dir: str, x: str = "t_001", y: str = "t_002") -> DataFrame:
    return S.group_correlation(read_table(spark, data_dir, "wafer_tests"), "wafer_id", x, y)


DEFAULT_PAIRS = (("t_001", "t_002"), ("t_008", "t_023"), ("t_020", "t_040"), ("t_014", "t_031"))


def pair_regression_job(spark: SparkSession, data_dir: str, pairs: Sequence[tuple[str, str]] = DEFAULT_PAIRS) -> DataFrame:
    return S.pair_regression(read_table(spark, data_dir, "wafer_tests"), pairs)


def verdict(bin_col: str = "bin"):
    """'FAIL' for failing soft bins (170 and above), else 'PASS' (NULL bins included)."""
    return F.when(F.col(bin_col) >= FAIL_BIN, F.lit("FAIL")).otherwise(F.lit("PASS"))


def bin_box_stats_job(spark: SparkSession, data_dir: str, test: str = "t_001") -> DataFrame:
    wafer = read_table(spark, data_dir, "wafer_tests")
    cats = read_table(spark, data_dir, "bin_categories")
    labelled = wafer.select("bin", verdict().alias("verdict"), S.nan_to_null(test).alias("_x")).join(F.broadcast(cats), "bin")
    stats = A.box_stats(labelled, ["category", "verdict"], "_x")
    return stats.select("category", "verdict", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def yield_pareto_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lot's failing bins from most to least frequent, with their share of the lot and the
    running share of its failures. A die that was loaded twice counts once."""
    dies = read_table(spark, data_dir, "wafer_tests").groupBy("lot_id", "device_id").agg(F.max("bin").alias("bin"))
    # One row for each lot and bin: the windows see few rows.
    bins = dies.groupBy("lot_id", F.when(F.col("bin") >= FAIL_BIN, F.col("bin")).alias("bin")).agg(F.count(F.lit(1)).alias("dies"))
    lot = Window.partitionBy("lot_id")
    failing = bins.withColumn("_all", F.sum("dies").over(lot)).where("bin IS NOT NULL")
    order = lot.orderBy(F.desc("dies"), "bin")
    names = read_table(spark, data_dir, "bin_categories").groupBy("bin").agg(F.min("category").alias("category"))
    return failing.join(names, "bin", "left").select(
        "lot_id", "bin", "category", "dies", F.row_number().over(order).alias("rank"), (F.col("dies") / F.col("_all")).alias("yield_loss"),
        (F.sum("dies").over(order) / F.sum("dies").over(lot)).alias("running_share"),
    )


ZONES = ("center", "middle", "edge")


def zone_comparison_job(spark: SparkSession, data_dir: str, x: str = "t_001", y: str = "t_002") -> DataFrame:
    """Pass share, the means of two tests and their ratio by wafer, for dies in the inner,
    middle and outer third of the radius side by side."""
    distance = F.col("die_x").cast("long") * F.col("die_x") + F.col("die_y").cast("long") * F.col("die_y")
    dies = read_table(spark, data_dir, "wafer_tests").select(
        "wafer_id", distance.alias("_q"), (verdict() == "PASS").cast("int").alias("pass"), S.nan_to_null(x).alias("x"), S.nan_to_null(y).alias("y")
    )
    reach = F.max("_q").over(Window.partitionBy("wafer_id"))
    zone = F.when(9 * F.col("_q") <= reach, "center").when(9 * F.col("_q") <= 4 * reach, "middle").otherwise("edge")
    means = dies.withColumn("zone", zone).groupBy("wafer_id").agg(*[F.avg(F.when(F.col("zone") == z, F.col(c))).alias(f"{c}_{z}") for c in ("pass", "x", "y") for z in ZONES])
    ratio = {z: F.when(F.col(f"y_{z}") != 0, F.col(f"x_{z}") / F.col(f"y_{z}")) for z in ZONES}
    metrics = [F.struct(F.lit(name).alias("metric"), *[F.col(f"{c}_{z}").alias(z) for z in ZONES]) for name, c in (("pass_share", "pass"), (x, "x"), (y, "y"))]
    return means.select("wafer_id", F.inline(F.array(*metrics, F.struct(F.lit("ratio").alias("metric"), *[ratio[z].alias(z) for z in ZONES]))))


def test_histogram_job(spark: SparkSession, data_dir: str, test: str = "t_001", bins: int = 20) -> DataFrame:
    wafer = read_table(spark, data_dir, "wafer_tests")
    labelled = wafer.select(verdict().alias("verdict"), S.nan_to_null(test).alias("_x"))
    return A.equal_width_histogram(labelled, "_x", bins, by=["verdict"])


def test_density_job(spark: SparkSession, data_dir: str, test: str = "t_001") -> DataFrame:
    """Density of each die's value under its wafer's normal fit (mean, sample deviation)."""
    wafer = read_table(spark, data_dir, "wafer_tests").select("device_id", "wafer_id", S.nan_to_null(test).alias("value"))
    fits = wafer.groupBy("wafer_id").agg(F.avg("value").alias("_mean"), F.stddev_samp("value").alias("_sigma"))
    return wafer.join(fits, "wafer_id").select(
        "device_id", "wafer_id", "value", A.gaussian_density(F.col("value"), F.col("_mean"), F.col("_sigma")).alias("density")
    )


def bin_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft bins numbered from 0 by falling row count, ties by bin."""
    counts = read_table(spark, data_dir, "wafer_tests").where(F.col("bin").isNotNull()).groupBy("bin").agg(
        F.count(F.lit(1)).alias("rows")
    )
    # One row per distinct bin: a small table, ordered in one partition.
    w = Window.orderBy(F.desc("rows"), "bin")
    return counts.select("bin", "rows", (F.row_number().over(w) - 1).cast("int").alias("label_index"))


def labelled_features(sc: Screened, cols: Sequence[str] | None = None, label: str = "bin") -> DataFrame:
    """Every row with a non-NULL label: ``device_id``, label as double, and the tests as a
    filled ``array<double>`` in test order (NULL and NaN as 0). Repeated rows stay."""
    use = list(sc.kept if cols is None else cols)
    return sc.all_rows.where(F.col(label).isNotNull()).select(
        "device_id", F.col(label).cast("double").alias("label"), M.filled_array(use).alias("features")
    )


def assemble_features_job(spark: SparkSession, data_dir: str, label: str = "bin", out: str | None = None) -> DataFrame:
    """Labelled feature arrays; records the tests with at most four distinct values and
    round-trips the vectors through ``label index:value`` text."""
    sc = screen(spark, data_dir)
    target = out or shared_folder(spark, "wafer-features")
    distinct = S.distinct_values(sc.all_rows, sc.kept)
    seq = dict(sc.candidates)
    spark.createDataFrame(
        [(c, seq[c], distinct[c], distinct[c] <= 4) for c in sc.kept],
        "test_name string, seq int, distinct_values bigint, categorical boolean",
    ).write.mode("overwrite").parquet(f"{target}/categorical")
    assembled = labelled_features(sc, label=label)
    libsvm_export(assembled, f"{target}/libsvm")
    back = libsvm_scan(spark, f"{target}/libsvm", len(sc.kept))
    agree = back.select(F.sum("label").alias("s"), F.count(F.lit(1)).alias("n")).first()
    expected = assembled.select(F.sum("label").alias("s"), F.count(F.lit(1)).alias("n")).first()
    if (agree["n"], agree["s"]) != (expected["n"], expected["s"]):
        raise RuntimeError("labelled vectors did not survive the text round trip")
    return assembled


def train_test_split_job(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED, weights=(0.7, 0.3)) -> DataFrame:
    wafer = read_table(spark, data_dir, "wafer_tests")
    return wafer.select("device_id", M.split_column("device_id", seed, weights).alias("split"))


def _with_split(df: DataFrame, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("_split", M.split_column("device_id", seed))
    return tagged.where(F.col("_split") == "train").drop("_split"), tagged.where(F.col("_split") == "test").drop("_split")


def _write_metrics(spark: SparkSession, label: str, metrics: dict[str, float]) -> None:
    rows = [(k, float(v)) for k, v in metrics.items()]
    spark.createDataFrame(rows, "metric string, value double").write.mode("overwrite").parquet(shared_folder(spark, label))


def bin_forest_job(spark: SparkSession, data_dir: str, trees: int = 10, seed: int = SPLIT_SEED) -> DataFrame:
    """Random forest of soft bins; labels indexed by frequency and decoded back to bins."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import IndexToString, StringIndexer

    sc = screen(spark, data_dir)
    data = labelled_features(sc).select("device_id", F.col("label").cast("int").cast("string").alias("bin_text"),
                                        M.as_vector(F.col("features")).alias("features"))
    train, test = _with_split(data, seed)
    indexer = StringIndexer(inputCol="bin_text", outputCol="label_idx", stringOrderType="frequencyDesc").fit(train)
    forest = RandomForestClassifier(labelCol="label_idx", featuresCol="features", numTrees=trees, seed=seed)
    decode = IndexToString(inputCol="prediction", outputCol="predicted_text", labels=indexer.labels)
    model = Pipeline(stages=[forest, decode]).fit(indexer.transform(train))
    scored = model.transform(test).select(
        "device_id", F.col("bin_text").cast("int").alias("bin"), F.col("predicted_text").cast("int").alias("predicted_bin")
    )
    scored = scored.cache()
    metrics = M.classification_metrics(
        scored.select(F.col("bin").cast("double").alias("y"), F.col("predicted_bin").cast("double").alias("p")), "y", "p"
    )
    _write_metrics(spark, "wafer-forest-metrics", metrics)
    return scored


def _target_rows(sc: Screened, target: str, feature_cols: Sequence[str]) -> DataFrame:
    return sc.all_rows.where(F.col(target).isNotNull()).select(
        "device_id", F.col(target).alias("actual"), M.as_vector(M.filled_array(feature_cols)).alias("features")
    )


def _fit_linear(train: DataFrame, **params):
    from pyspark.ml.regression import LinearRegression

    return LinearRegression(featuresCol="features", labelCol="actual", **params).fit(train)


ELASTIC_NET = {"maxIter": 10, "regParam": 0.3, "elasticNetParam": 0.8}


def elastic_net_job(spark: SparkSession, data_dir: str, target: str = "t_003") -> DataFrame:
    """Elastic-net fit of one test from the other screened tests; held-out predictions."""
    sc = screen(spark, data_dir)
    feats = [c for c in sc.kept if c != target]
    train, test = _with_split(_target_rows(sc, target, feats))
    model = _fit_linear(train, **ELASTIC_NET)
    scored = model.transform(test).select("device_id", "actual", "prediction")
    _write_metrics(spark, "wafer-elastic-net-metrics", M.regression_metrics(scored, "actual"))
    return scored


def coefficient_ranking_job(spark: SparkSession, data_dir: str, target: str = "t_003") -> DataFrame:
    sc = screen(spark, data_dir)
    feats = [c for c in sc.kept if c != target]
    train, _ = _with_split(_target_rows(sc, target, feats))
    coefs = _fit_linear(train, **ELASTIC_NET).coefficients.toArray()
    seq = dict(sc.candidates)
    # One coefficient per feature test: a short list ranked on the driver.
    ranked = sorted(zip(feats, coefs), key=lambda t: (-abs(float(t[1])), seq[t[0]]))
    return spark.createDataFrame(
        [(i + 1, name, float(c)) for i, (name, c) in enumerate(ranked)], "rank int, test_name string, coefficient double"
    )


def regress_each_test_job(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """For targets from the third screened test on, a model from the earlier tests only."""
    sc = screen(spark, data_dir)
    base = sc.all_rows.select("device_id", *sc.kept).cache()
    rows = []
    for pos in range(2, min(len(sc.kept), 2 + limit)):
        target, feats = sc.kept[pos], sc.kept[:pos]
        data = base.where(F.col(target).isNotNull()).select(
            "device_id", F.col(target).alias("actual"), M.as_vector(M.filled_array(feats)).alias("features")
        )
        train, test = _with_split(data)
        scored = _fit_linear(train, **ELASTIC_NET).transform(test)
        m = M.regression_metrics(scored, "actual")
        rows.append((target, len(feats), m["rmse"], m["r2"]))
    base.unpersist()
    return spark.createDataFrame(rows, "target string, n_features int, rmse double, r2 double")


def test_reduction_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Which tests must be measured, and how well the others follow from earlier ones.

    Empty and constant tests go, then those that repeat an earlier one. The first two that are
    left are measured; each later one is modelled from all before it. Writes the reduced
    table and the models' coefficients, largest first.
    """
    sc = screen(spark, data_dir)
    target = out or shared_folder(spark, "wafer-reduction")
    S.prune_correlated(spearman_matrix(spark, sc), kept_order(spark, sc)).write.parquet(f"{target}/copies")
    copies = spark.read.parquet(f"{target}/copies").where("dropped").select("test_name", "because_of")
    # Names of tests: a list as long as the table is wide.
    dropped = {r.test_name for r in copies.collect()}
    left = [c for c in sc.kept if c not in dropped]
    sc.rows.select(*ID_COLS, *left).write.parquet(f"{target}/reduced")
    rows = sc.all_rows.withColumn("train", M.split_column("device_id", SPLIT_SEED) == "train")
    nested_models(rows, left).write.parquet(f"{target}/models")
    models = spark.read.parquet(f"{target}/models")
    places = spark.createDataFrame([(c, i) for i, c in enumerate(left)], "test_name string, target int")
    named = places.join(models, "target", "left").drop("coefficients")
    features = places.select(F.col("target").alias("feature_no"), F.col("test_name").alias("feature"))
    coefficients = models.join(places, "target").select("test_name", F.posexplode("coefficients").alias("feature_no", "coefficient")).join(features, "feature_no")
    coefficients.select("test_name", "feature", "coefficient").orderBy("test_name", F.abs("coefficient").desc(), "feature_no").write.parquet(f"{target}/coefficients")
    modelled = F.col("target") >= 2
    decision = F.coalesce("reason", F.when(F.col("because_of").isNotNull(), "correlated"), F.when(modelled, "modelled"), F.lit("measured"))
    return sc.report.join(copies, "test_name", "left").join(named, "test_name", "left").select(
        "test_name", "seq", decision.alias("decision"), "because_of", F.when(modelled, F.col("target")).alias("n_features"), "rmse", "r2"
    )


RIDGE = {"regParam": 0.01, "elasticNetParam": 0.0, "solver": "normal"}


def ridge_job(spark: SparkSession, data_dir: str, target: str = "t_003", reg: float = 0.01) -> DataFrame:
    sc = screen(spark, data_dir)
    feats = [c for c in sc.kept if c != target]
    train, test = _with_split(_target_rows(sc, target, feats))
    model = _fit_linear(train, **{**RIDGE, "regParam": reg})
    return model.transform(test).select("device_id", "actual", "prediction")


def model_round_trip_job(spark: SparkSession, data_dir: str, target: str = "t_003", out: str | None = None) -> DataFrame:
    """Fit preparation and ridge model as one pipeline, save, reload, score every row."""
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    sc = screen(spark, data_dir)
    feats = [c for c in sc.kept if c != target]
    rows = sc.all_rows.where(F.col(target).isNotNull()).select(
        "device_id",
        F.col(target).alias("actual"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in feats],
    )
    train, _ = _with_split(rows)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=feats, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="actual", **RIDGE),
        ]
    )
    model = pipeline.fit(train)
    target_dir = out or shared_folder(spark, "wafer-ridge-model")
    model.write().overwrite().save(target_dir)
    loaded = PipelineModel.load(target_dir)
    # Score each row with the fitted model, then with the reloaded one, in one plan.
    before = model.transform(rows).withColumnRenamed("prediction", "prediction_before").drop("features")
    return loaded.transform(before).select("device_id", "prediction", "prediction_before")


def array_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic head on frozen feature arrays predicting fail (bin >= 170)."""
    from pyspark.ml.classification import LogisticRegression

    sc = screen(spark, data_dir)
    data = labelled_features(sc).select(
        "device_id",
        (F.col("label") >= FAIL_BIN).cast("int").alias("label"),
        M.as_vector(F.col("features")).alias("features"),
    )
    train, test = _with_split(data)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100).fit(train)
    scored = model.transform(test)
    p1 = M.vector_element(F.col("probability"), 1)
    return scored.select("device_id", "label", p1.alias("probability"), (p1 > 0.5).cast("int").alias("predicted"))


def dense_classify_job(spark: SparkSession, data_dir: str, hidden: int = 32, seed: int = SPLIT_SEED) -> DataFrame:
    """Feed-forward softmax classifier of pass/fail on standardised screened tests."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.feature import StandardScaler

    sc = screen(spark, data_dir)
    data = labelled_features(sc).select(
        "device_id",
        (F.col("label") >= FAIL_BIN).cast("int").alias("label"),
        M.as_vector(F.col("features")).alias("raw"),
    )
    train, test = _with_split(data)
    pipeline = Pipeline(
        stages=[
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            MultilayerPerceptronClassifier(
                featuresCol="features", labelCol="label", layers=[len(sc.kept), hidden, 2], seed=seed, maxIter=200
            ),
        ]
    )
    model = pipeline.fit(train)
    return model.transform(test).select("device_id", "label", F.col("prediction").cast("int").alias("predicted"))


WAFER_YIELD_PARETO_SQL = """
WITH d AS (SELECT lot_id, device_id, max(bin) AS bin FROM wafer_tests GROUP BY ALL),
n AS (SELECT lot_id, count(*) AS all_dies, count(*) FILTER (WHERE bin >= 170) AS bad FROM d GROUP BY lot_id),
b AS (SELECT lot_id, bin, count(*) AS dies FROM d WHERE bin >= 170 GROUP BY ALL)
SELECT b.lot_id, b.bin, (SELECT min(category) FROM bin_categories c WHERE c.bin = b.bin) AS category, dies,
  CAST(row_number() OVER w AS INTEGER) AS rank, dies / all_dies AS yield_loss, sum(dies) OVER w / bad AS running_share
FROM b JOIN n ON b.lot_id IS NOT DISTINCT FROM n.lot_id WINDOW w AS (PARTITION BY b.lot_id ORDER BY dies DESC, b.bin)
"""

_ZONE_METRICS = {
    "pass_share": "avg(CASE WHEN bin >= 170 THEN 0 ELSE 1 END)",
    "t_001": "avg(x)",
    "t_002": "avg(y)",
    "ratio": "avg(x) / nullif(avg(y), 0)",
}
WAFER_ZONE_COMPARISON_SQL = """
WITH q AS (SELECT *, die_x * die_x + die_y * die_y AS q, CASE WHEN NOT isnan(t_001) THEN t_001 END AS x, CASE WHEN NOT isnan(t_002) THEN t_002 END AS y FROM wafer_tests),
z AS (SELECT *, CASE WHEN 9 * q <= max(q) OVER w THEN 1 WHEN 9 * q <= 4 * max(q) OVER w THEN 2 ELSE 3 END AS zone FROM q WINDOW w AS (PARTITION BY wafer_id)),
m AS (""" + " UNION ALL ".join(f"SELECT wafer_id, zone, '{name}' AS metric, {value} AS v FROM z GROUP BY wafer_id, zone" for name, value in _ZONE_METRICS.items()) + """)
SELECT wafer_id, metric, max(v) FILTER (WHERE zone = 1) AS center, max(v) FILTER (WHERE zone = 2) AS middle, max(v) FILTER (WHERE zone = 3) AS edge
FROM m GROUP BY wafer_id, metric
"""
