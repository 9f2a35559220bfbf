"""From raw documents to token pieces: a cleaning pipeline in five stages.

Each stage takes the documents that the one before it kept, as a table. Rows are told apart by a
hash of their id and text, so repeated and missing ids do no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.ngram_join import similar_groups
from quarry.llm.passage_quality import train_on_labels, with_quality
from quarry.llm.phrase_index import benchmark_contamination
from quarry.llm.piece_lattice import encode_and_decode
from quarry.llm.site_lines import drop_boilerplate
from quarry.session import shared_folder
from quarry.sources.tables import read_table


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = train_on_labels(docs, read_table(spark, data_dir, "labels"))
    return with_quality(docs, model, "__quality").where("__quality >= 0.5").select(docs.columns)


def cut_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the lines that many pages of a source carry; every document stays."""
    cut = drop_boilerplate(docs, "source", "text")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and of each repeated row."""
    groups = similar_groups(docs.select(row_key().alias("doc_id"), "text")).withColumnRenamed("doc_id", "__row").checkpoint()
    others = groups.where("__row <> component_id").select("__row").distinct()
    repeated = groups.where("__row = component_id AND size > 0").groupBy("__row").count().where("count > 1").select("__row").checkpoint()
    kept = docs.withColumn("__row", row_key()).join(others, "__row", "left_anti")
    once = kept.join(repeated, "__row", "left_anti")
    return once.union(kept.join(repeated, "__row", "left_semi").dropDuplicates(["__row"])).select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents of which a twentieth or more is benchmark text."""
    judged = benchmark_contamination(docs.select(row_key().alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    contaminated = judged.where("contaminated").select(F.col("doc_id").alias("__row")).distinct().checkpoint()
    return docs.withColumn("__row", row_key()).join(contaminated, "__row", "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the remaining documents, and spell their pieces out again."""
    return encode_and_decode(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", cut_boilerplate_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_documents),
    ("SentencePiece encoding and decoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``; each result is written and read back for the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = shared_folder(spark, name.lower().replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
