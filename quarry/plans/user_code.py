"""Running user code at scale: rows piped through an external script, a reducer per key
group, and a function mapped over records or Arrow column batches.

All three keep Spark in charge of distribution: the script and the reducer see one
partition's clustered, sorted rows (or one key group), and mapped functions see Arrow
batches, never the whole table.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ship_package
from quarry.sources.tables import read_table

QUAL_KEYS = ("product", "qual", "variant", "test")


def script_transform(df: DataFrame, command: str, output_schema: str, cluster_by: Sequence[str], sort_by: Sequence[str] = ()) -> DataFrame:
    """Pipe the rows, clustered by ``cluster_by`` and sorted by it (then ``sort_by``), as
    tab-separated text through ``command``; its output lines are typed by ``output_schema``."""
    clustered = df.repartition(*cluster_by).sortWithinPartitions(*cluster_by, *sort_by)
    view = f"_transform_input_{abs(hash((command, tuple(df.columns)))) % 10**8}"
    clustered.createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in df.columns)
    script = command.replace("'", "\\'")
    tabs = "ROW FORMAT DELIMITED FIELDS TERMINATED BY '\\t'"
    return df.sparkSession.sql(
        f"SELECT TRANSFORM({cols}) {tabs} USING '{script}' AS ({output_schema}) {tabs} FROM {view}"
    )


def key_summary_command() -> str:
    """The command that runs the bundled key-summary reducer with this Python."""
    path = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "functions", "scripts", "key_summary.py")
    return f"{sys.executable} {path}"


def script_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector records piped through the key-summary reducer: rows and cycle range per
    qualification key."""
    df = read_table(spark, data_dir, "sector_errors").select(*QUAL_KEYS, "cycle")
    return script_transform(
        df,
        key_summary_command(),
        "product string, qual string, variant string, test string, rows bigint, min_cycle int, max_cycle int",
        QUAL_KEYS,
        ("cycle",),
    )


def group_reduce(df: DataFrame, keys: Sequence[str], sort_by: Sequence[str], reducer: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Call ``reducer`` once per key group with the group's rows sorted by ``sort_by`` and
    union what it returns. A group is one pandas frame, so groups must fit a task's memory."""

    ship_package(df.sparkSession)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return reducer(pdf.sort_values(list(sort_by), kind="stable", na_position="first").reset_index(drop=True))

    return df.groupBy(*keys).applyInPandas(run, schema)


def fail_cycle_runs(pdf: pd.DataFrame) -> pd.DataFrame:
    """For one qualification key's rows sorted by cycle: one row per cycle with its row count
    and the running row count up to it."""
    counts = pdf.groupby("cycle", sort=True, dropna=False).size().reset_index(name="rows")
    counts["running_rows"] = counts["rows"].cumsum()
    for k in QUAL_KEYS:
        counts[k] = pdf[k].iloc[0]
    return counts[[*QUAL_KEYS, "cycle", "rows", "running_rows"]]


def group_reduce_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "sector_errors").select(*QUAL_KEYS, "cycle")
    return group_reduce(
        df, QUAL_KEYS, ("cycle",), fail_cycle_runs,
        "product string, qual string, variant string, test string, cycle int, rows bigint, running_rows bigint",
    )


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch (a pandas frame) of ``df``."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield fn(b)

    return df.mapInPandas(run, schema)


def map_records(df: DataFrame, fn: Callable[[dict], dict], schema: str) -> DataFrame:
    """Apply ``fn`` to each record (a dict) of ``df``; batches still travel as Arrow."""
    names = [f.strip().split(" ")[0] for f in schema.split(",")]

    def run(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([fn(r) for r in batch.to_dict("records")], columns=names)

    return map_batches(df, run, schema)


def parse_sample_batch(batch: pd.DataFrame) -> pd.DataFrame:
    """The second whitespace field of each capture line as a float (NaN when absent or not a
    finite number), vectorised over the batch."""
    second = batch["line"].str.strip().str.split(r"[ \t]+", n=2, regex=True).str[1]
    ok = second.str.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", na=False)
    value = pd.to_numeric(second.where(ok), errors="coerce")
    value = value.where(value.abs() < float("inf"))
    return pd.DataFrame({"source_file": batch["source_file"], "line_no": batch["line_no"], "value": value})


def map_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture lines mapped batch-wise to ``(source_file, line_no, value)``."""
    lines = read_table(spark, data_dir, "trace_lines").select("source_file", "line_no", "line")
    out = map_batches(lines, parse_sample_batch, "source_file string, line_no int, value double")
    return out.withColumn("value", F.when(~F.isnan("value"), F.col("value")))


SCRIPT_TRANSFORM_SQL = """
SELECT product, qual, variant, test, count(*) AS rows, min(cycle) AS min_cycle, max(cycle) AS max_cycle
FROM sector_errors GROUP BY 1, 2, 3, 4
"""

GROUP_REDUCE_SQL = """
WITH c AS (SELECT product, qual, variant, test, cycle, count(*) AS rows FROM sector_errors GROUP BY ALL)
SELECT product, qual, variant, test, cycle, rows,
  CAST(sum(rows) OVER (PARTITION BY product, qual, variant, test ORDER BY cycle NULLS FIRST) AS BIGINT) AS running_rows
FROM c
"""
