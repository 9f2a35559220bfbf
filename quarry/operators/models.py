"""MLlib building blocks: repeatable key-hash splits, feature vectors and model helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 1_000_000


def split_column(key: str, seed: int = 42, weights: Sequence[float] = (0.7, 0.3)) -> Column:
    """'train' or 'test' from a seeded hash of ``key``.

    The side depends only on the key value and the seed, so repeated keys share a side and a
    rerun, a repartitioning or another row order gives the same split.
    """
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(_HASH_BUCKETS)) / F.lit(float(_HASH_BUCKETS))
    share = float(weights[0]) / float(sum(weights))
    return F.when(u < F.lit(share), F.lit("train")).otherwise(F.lit("test"))


def filled_array(cols: Sequence[str], fill: float = 0.0) -> Column:
    """The listed columns as one ``array<double>``, NULL and NaN replaced by ``fill``."""
    items = []
    for c in cols:
        v = F.col(c).try_cast("double")
        items.append(F.when(v.isNull() | F.isnan(v), F.lit(fill)).otherwise(v))
    return F.array(*items)


def as_vector(arr: Column) -> Column:
    """An ``array<double>`` column as an MLlib dense vector (JVM-side conversion)."""
    from pyspark.ml.functions import array_to_vector

    return array_to_vector(arr)


def vector_element(vec: Column, i: int) -> Column:
    """Element ``i`` of an MLlib vector column as a double."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(vec)[i]


def regression_metrics(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> dict[str, float]:
    """Held-out RMSE and r squared, computed by one distributed aggregate."""
    from pyspark.ml.evaluation import RegressionEvaluator

    ev = RegressionEvaluator(labelCol=label, predictionCol=prediction)
    return {"rmse": ev.evaluate(predictions, {ev.metricName: "rmse"}), "r2": ev.evaluate(predictions, {ev.metricName: "r2"})}


def classification_metrics(predictions: DataFrame, label: str, prediction: str) -> dict[str, float]:
    """Accuracy and weighted F1 of ``prediction`` against ``label`` (same encoding on both)."""
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    ev = MulticlassClassificationEvaluator(labelCol=label, predictionCol=prediction)
    return {
        "accuracy": ev.evaluate(predictions, {ev.metricName: "accuracy"}),
        "weighted_f1": ev.evaluate(predictions, {ev.metricName: "f1"}),
    }
