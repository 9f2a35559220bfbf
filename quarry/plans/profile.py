"""A profile of raw tables: how many cells of each column are missing or readable as numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, FloatType, NumericType, StringType

from quarry.sources.tables import read_table

TABLES = ("price_bars", "sector_errors", "failed_blocks", "rides", "wafer_tests")
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def readable_number(column: Column, kind: DataType) -> Column:
    """The cell as a finite double, NULL where it is none."""
    if isinstance(kind, StringType):
        value = F.when(column.rlike(NUMBER), F.trim(F.regexp_replace(column, r"\s", "")).try_cast("double"))
    elif isinstance(kind, NumericType) and not isinstance(kind, BooleanType):
        value = column.cast("double")
    else:
        return F.lit(None).cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def profile_columns(table: DataFrame, name: str, pattern: str = ".*") -> DataFrame:
    """One row for each column of ``table`` whose whole name matches ``pattern``: its rows,
    missing cells (NULL or NaN), readable numbers and their mean.

    The table is read once, with one aggregate over all its columns.
    """
    fields = table.select(table.colRegex(f"`{pattern}`")).schema.fields
    if not fields:
        return table.sparkSession.createDataFrame([], "table_name string, column_name string, rows bigint, nulls bigint, numbers bigint, mean double")
    figures = []
    for f in fields:
        cell = F.col(f"`{f.name}`")
        missing = cell.isNull() | F.isnan(cell) if isinstance(f.dataType, (DoubleType, FloatType)) else cell.isNull()
        number = readable_number(cell, f.dataType)
        figures.append(
            F.struct(
                F.lit(f.name).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count_if(missing).alias("nulls"), F.count(number).alias("numbers"), F.avg(number).alias("mean")
            )
        )
    return table.agg(F.array(*figures).alias("figures")).select(F.lit(name).alias("table_name"), F.inline("figures"))


def table_profile_job(spark: SparkSession, data_dir: str, pattern: str = ".*", tables: Sequence[str] = TABLES) -> DataFrame:
    """The profiles of all raw tables below each other."""
    profiles = [profile_columns(read_table(spark, data_dir, t), t, pattern) for t in tables]
    found = profiles[0]
    for p in profiles[1:]:
        found = found.unionByName(p)
    return found
