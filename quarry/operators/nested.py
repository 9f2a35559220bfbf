"""Linear models of every column from the columns before it, all from one set of sums.

A model needs only the sums of products of its columns. They are taken in one pass over the
table, whatever the number of models, added up by Spark, and each model is then solved alone.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.screening import nan_to_null
from quarry.session import ship_package

#: Sums that a task may hold at a time; more columns take more passes over the table.
MAX_SUMS = 4_000_000
PRODUCTS = "target int, train boolean, cell int, total double"
MODELS = "target int, rmse double, r2 double, coefficients array<double>"


def _products(batches: Iterator[pa.RecordBatch], targets: range, centre: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums of products of ones, the columns before each target, and the target itself."""
    sums = {(t, side): np.zeros((t + 2, t + 2)) for t in targets for side in (True, False)}
    for batch in batches:
        train = batch.column("train").to_numpy(zero_copy_only=False).astype(bool)
        values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]]).astype(float)
        missing = np.isnan(values)
        rows = np.column_stack([np.ones(len(values)), np.where(missing, 0.0, values) - centre[: values.shape[1]]])
        for (t, side), total in sums.items():
            used = rows[~missing[:, t] & (train == side), : t + 2]
            total += used.T @ used
    for (t, side), total in sums.items():
        cells = total.ravel()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(cells), t, np.int32)), pa.array([side] * len(cells)), pa.array(np.arange(len(cells), dtype=np.int32)), pa.array(cells)],
            ["target", "train", "cell", "total"],
        )


def elastic_net(products: np.ndarray, centre: np.ndarray, reg: float, mixing: float, sweeps: int) -> np.ndarray:
    """Intercept and coefficients by coordinate descent, for columns scaled to unit deviation.

    The last row and column of ``products`` belong to the target, the first to the ones.
    """
    n = products[0, 0]
    means = products[0, 1:] / n
    spread = (products[1:, 1:] - n * np.outer(means, means)) / max(n - 1, 1)
    deviation = np.sqrt(np.clip(np.diag(spread), 0, None))
    varies = deviation > 1e-9 * np.maximum(1, np.abs(centre))
    scale = np.where(varies, deviation, 1)
    weights = np.zeros(len(means) - 1)
    if varies[-1]:
        scaled = spread / np.outer(scale, scale)
        reg = reg / scale[-1]
        for _ in range(sweeps):
            for k in np.flatnonzero(varies[:-1]):
                rest = scaled[k, -1] - scaled[k, :-1] @ weights + scaled[k, k] * weights[k]
                weights[k] = np.sign(rest) * max(abs(rest) - reg * mixing, 0) / (scaled[k, k] + reg * (1 - mixing))
    weights *= scale[-1] / scale[:-1]
    return np.concatenate([[means[-1] - means[:-1] @ weights], weights])


def _solve(sums: pd.DataFrame, centre: np.ndarray, reg: float, mixing: float, sweeps: int) -> pd.DataFrame:
    target = int(sums["target"].iloc[0])
    train, test = (sums[sums["train"] == side].sort_values("cell")["total"].to_numpy().reshape(target + 2, target + 2) for side in (True, False))
    rmse = r2 = coefficients = None
    if train[0, 0]:
        model = elastic_net(train, centre[: target + 1], reg, mixing, sweeps)
        coefficients = model[1:].tolist()
        if test[0, 0]:
            error = np.concatenate([-model, [1.0]])
            squares = max(float(error @ test @ error), 0.0)
            total = test[-1, -1] - test[0, -1] ** 2 / test[0, 0]
            rmse = float(np.sqrt(squares / test[0, 0]))
            r2 = 1 - squares / total if total > 0 else None
    return pd.DataFrame({"target": [target], "rmse": [rmse], "r2": [r2], "coefficients": [coefficients]})


def nested_models(rows: DataFrame, columns: Sequence[str], train: str = "train", reg: float = 0.3, mixing: float = 0.8, sweeps: int = 10) -> DataFrame:
    """A model of each of ``columns`` from the third on, from all columns before it.

    ``target`` is the column's place in ``columns``. A missing value counts as 0 in a feature; a
    row without the target is left out. Rows with a true ``train`` are fitted, the others
    give ``rmse`` and ``r2``, which are NULL where there are none; ``r2`` also where the target has
    a single value.
    """
    spark = rows.sparkSession
    ship_package(spark)
    if len(columns) < 3:
        return spark.createDataFrame([], MODELS)
    numbers = rows.select(F.col(train).alias("train"), *[nan_to_null(F.col(c).cast("double")).alias(f"c{i}") for i, c in enumerate(columns)])
    # One mean for each column; products of centred values keep their digits.
    means = numbers.agg(*[F.avg(c) for c in numbers.columns[1:]]).first()
    centre = np.array([m or 0.0 for m in means])
    parts, begin = [], 2
    while begin < len(columns):
        end = begin + 1
        while end < len(columns) and 2 * sum((t + 2) ** 2 for t in range(begin, end + 1)) <= MAX_SUMS:
            end += 1
        used = numbers.select("train", *numbers.columns[1 : end + 1])
        parts.append(used.mapInArrow(functools.partial(_products, targets=range(begin, end), centre=centre), PRODUCTS))
        begin = end
    sums = functools.reduce(DataFrame.union, parts).groupBy("target", "train", "cell").agg(F.sum("total").alias("total"))
    return sums.groupBy("target").applyInPandas(lambda group: _solve(group, centre, reg, mixing, sweeps), MODELS)
