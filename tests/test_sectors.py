"""Sector and failed-block jobs against DuckDB, plus the partition layout of clustered rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows
from quarry.plans import sectors as S

CASES = [
    (S.fail_bit_frequency_job, S.SECTOR_FAIL_BIT_FREQUENCY_SQL),
    (S.failure_rates_job, S.SECTOR_FAILURE_RATES_SQL),
    (S.script_aggregate_job, S.SECTOR_SCRIPT_AGGREGATE_SQL),
    (S.file_prefixes_job, S.SECTOR_FILE_PREFIXES_SQL),
    (S.map_explode_job, S.SECTOR_MAP_EXPLODE_SQL),
    (S.cluster_rows_job, S.SECTOR_CLUSTER_ROWS_SQL),
    (S.partitioned_store_job, S.SECTOR_PARTITIONED_STORE_SQL),
    (S.failed_block_addresses_job, S.FAILED_BLOCK_ADDRESSES_SQL),
    (S.failed_block_die_match_job, S.FAILED_BLOCK_DIE_MATCH_SQL),
    (S.failed_block_repeaters_job, S.FAILED_BLOCK_REPEATERS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_clustered_keys_live_in_one_sorted_partition(spark, sf001):
    df = S.cluster_rows_job(spark, sf001).withColumn("_p", F.spark_partition_id())
    spread = df.groupBy(*S.QUAL_KEYS).agg(F.count_distinct("_p").alias("parts"))
    assert spread.where("parts > 1").count() == 0
    for part in df.select("_p", *S.QUAL_KEYS).toPandas().groupby("_p"):
        keys = [tuple(r) for r in part[1][list(S.QUAL_KEYS)].itertuples(index=False)]
        assert keys == sorted(keys)


def test_partition_filter_prunes_folders(spark, sf001):
    S.partitioned_store_job(spark, sf001)
    product = spark.table(S.STORE_TABLE).select("product").first()["product"]
    q = spark.table(S.STORE_TABLE).where(F.col("product") == product)
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "product" in plan
    direct = S.sectors(spark, sf001).where(F.col("product") == product)
    assert q.count() == direct.count()


def test_script_aggregate_examples(spark, tmp_path):
    rows = [("P", "Q", "V", "T", 1, "pg", 512, "f", "1", "2", "4", "8", None, "", "NA", " "),
            ("P", "Q", "V", "T", 2, "pg", 512, "f", "-3", " -2", None, None, None, None, None, None)]
    cols = "product string, qual string, variant string, test string, cycle int, page_type string, sector_size int, avro_file_name string, " + ", ".join(
        f"s{i} string" for i in range(8)
    )
    spark.createDataFrame(rows, cols).write.parquet(str(tmp_path / "sector_errors.parquet"))
    got = {r["cycle"]: (r["n"], r["min_fbc"], r["max_fbc"], r["avg_floor"], r["median"]) for r in S.script_aggregate_job(spark, str(tmp_path)).collect()}
    assert got == {1: (4, 1, 8, 3, 3.0), 2: (2, -3, -2, -3, -2.5)}
