"""Delimited text, libsvm and plain-text sources and sinks, and external tables over them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def csv_scan(spark: SparkSession, path: str, sep: str = ",", schema: str | None = None) -> DataFrame:
    """Delimited files with a header line; types are declared when a schema is given, else inferred."""
    reader = spark.read.option("header", True).option("sep", sep)
    if schema:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def csv_folder_scan(spark: SparkSession, folder: str, name_glob: str, schema: str, sep: str = ",") -> DataFrame:
    """Everything in ``folder`` that is named like ``name_glob``, files and folders of files, as one
    table; each file's header is dropped. Quoted fields may hold line breaks."""
    return spark.read.schema(schema).csv(f"{folder}/{name_glob}", sep=sep, header=True, escape='"', multiLine=True)


def delimited_export(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> None:
    """Write ``df`` as delimited text, overwriting ``path``.

    Values containing the separator, quotes or surrounding spaces are quoted, NULL is written
    as an empty field and an empty string as ``""`` so the two stay apart on reading back.
    """
    (
        df.write.mode("overwrite")
        .option("sep", sep)
        .option("header", header)
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = True) -> DataFrame:
    """Read files written by :func:`delimited_export` back with declared types."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )


def text_table(
    spark: SparkSession,
    name: str,
    columns: str,
    location: str,
    sep: str = ",",
    header: bool = True,
) -> DataFrame:
    """Declare an external table over delimited files if it does not exist, and return it.

    ``header`` skips one header line per file. The table keeps NULL (empty field) apart from
    the empty string (``""``).
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING csv "
        f"OPTIONS (header '{str(header).lower()}', sep '{sep}', nullValue '', emptyValue '', "
        f"ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false') "
        f"LOCATION '{location}'"
    )
    return spark.table(name)


def raw_text_scan(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """A naive delimited reader: names come from the first line, every line equal to it is dropped.

    Non-ASCII characters are removed and fields are split at ``sep`` without quote handling.
    All values stay strings.
    """
    lines = spark.read.text(path).select(F.regexp_replace("value", r"[^\x00-\x7F]", "").alias("line"))
    first = lines.first()
    if first is None:
        return spark.createDataFrame([], "line string")
    names = first["line"].split(sep)
    body = lines.where(F.col("line") != F.lit(first["line"]))
    parts = F.split(F.col("line"), _regex_quote(sep), -1)
    return body.select(*[F.get(parts, i).alias(n) for i, n in enumerate(names)])


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


def line_count(spark: SparkSession, path: str) -> DataFrame:
    """Lines per file under ``path``; an unterminated last line counts."""
    return (
        spark.read.text(path)
        .select(F.col("_metadata.file_path").alias("path"))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def libsvm_export(df: DataFrame, path: str, label: str = "label", features: str = "features") -> None:
    """Write ``label index:value ...`` lines (1-based indices, zeros omitted) for a double array column."""
    arr = F.col(features)
    items = F.filter(
        F.transform(arr, lambda x, i: F.struct((i + 1).alias("i"), x.alias("x"))),
        lambda s: s["x"] != F.lit(0.0),
    )
    text = F.concat_ws(
        " ",
        F.col(label).cast("string"),
        F.array_join(F.transform(items, lambda s: F.concat(s["i"].cast("string"), F.lit(":"), s["x"].cast("string"))), " "),
    )
    df.select(F.trim(text).alias("value")).write.mode("overwrite").text(path)


def libsvm_scan(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Read ``label index:value`` rows with Spark's libsvm source (sparse vectors)."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)


def select_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Keep (and order) the listed columns, then drop named ones."""
    out = df.select(*keep) if keep is not None else df
    return out.drop(*drop) if drop else out
