"""Flash qualification jobs over sector fail-bit records and failed-block lists.

Sector records carry eight fail-bit counts ``s0 .. s7`` as text; :func:`fail_bits_long`
unpivots them with ``stack`` (one pass, no union of eight scans) and types them once.
Records are keyed by product, qualification, variant and test; one product holds a large
share of the rows, so aggregates are finer-grained than the product or combine map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import clean_int_text
from quarry.operators.quantiles import exact_median
from quarry.session import shared_folder, shared_root
from quarry.sources.tables import read_table

QUAL_KEYS = ("product", "qual", "variant", "test")
GROUP_KEYS = (*QUAL_KEYS, "cycle", "page_type", "sector_size")
SECTOR_COLS = tuple(f"s{i}" for i in range(8))
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sector_errors")


def fail_bits_long(df: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """One row per record and sector column: the keys, ``sector`` name and ``fbc`` as int."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in SECTOR_COLS)
    long = df.select(*keys, F.expr(f"stack({len(SECTOR_COLS)}, {pairs}) AS (sector, raw)"))
    return long.select(*keys, "sector", clean_int_text("raw").alias("fbc"))


def fail_bit_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    long = fail_bits_long(sectors(spark, data_dir))
    return long.groupBy(*GROUP_KEYS, "fbc").agg(F.count(F.lit(1)).alias("rows"))


def failure_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sectors with at least so many failing bits (``sfr``) against the bit error rate
    (``ber``), for each group and each count read in it.

    Readings are counted per group and count before the window, which so sees each count once.
    """
    raw = sectors(spark, data_dir).select(*GROUP_KEYS, F.explode(F.array(*SECTOR_COLS)).alias("raw"))
    digits = F.regexp_replace("raw", r"^\s+|\s+$", "")
    counts = raw.where(digits.rlike("^[0-9]{1,18}$")).groupBy(*GROUP_KEYS, digits.cast("bigint").alias("fbc")).agg(F.count("raw").alias("readings"))
    group = Window.partitionBy(*GROUP_KEYS)
    rows = counts.select(*GROUP_KEYS, "fbc", F.sum("readings").over(group).alias("sectors"), F.sum("readings").over(group.orderBy(F.desc("fbc"))).alias("failing"))
    bits = F.when(F.col("sector_size") > 0, 8.0 * F.col("sector_size"))
    return rows.select("*", (F.col("fbc") / bits).alias("ber"), (F.col("failing") / F.col("sectors")).alias("sfr"))


def script_aggregate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum, floored mean and exact median per qualification group.

    The rows of a group are clustered into one partition and sorted there, then one
    aggregate reads them; the exact median's buffer holds one count per distinct fail-bit
    value, a small set.
    """
    long = fail_bits_long(sectors(spark, data_dir)).where(F.col("fbc").isNotNull())
    clustered = long.repartition(*GROUP_KEYS).sortWithinPartitions(*GROUP_KEYS, "fbc")
    return clustered.groupBy(*GROUP_KEYS).agg(
        F.count("fbc").alias("n"),
        F.min("fbc").alias("min_fbc"),
        F.max("fbc").alias("max_fbc"),
        F.floor(F.sum("fbc") / F.count("fbc")).cast("bigint").alias("avg_floor"),
        exact_median(F.col("fbc").cast("double")).alias("median"),
    )


def file_prefixes_job(spark: SparkSession, data_dir: str, length: int = 5, pattern: str = "QF%") -> DataFrame:
    named = sectors(spark, data_dir).select(F.substring("avro_file_name", 1, length).alias("prefix"), "avro_file_name")
    return named.where(F.col("prefix").like(pattern)).groupBy("prefix").agg(
        F.count_distinct("avro_file_name").alias("files"), F.count(F.lit(1)).alias("rows")
    )


def map_explode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = sectors(spark, data_dir)
    map_a = F.map_from_arrays(F.array(*[F.lit(c) for c in SECTOR_COLS[:4]]), F.array(*[F.col(c) for c in SECTOR_COLS[:4]]))
    map_b = F.map_from_arrays(F.array(*[F.lit(c) for c in SECTOR_COLS[4:]]), F.array(*[F.col(c) for c in SECTOR_COLS[4:]]))
    base = ["avro_file_name", *QUAL_KEYS, "cycle"]
    a = df.select(*base, map_a.alias("map_a"), map_b.alias("map_b"))
    a = a.select(*base, F.explode("map_a").alias("key_a", "value_a"), "map_b")
    return a.select(*base, "key_a", "value_a", F.explode("map_b").alias("key_b", "value_b"))


def cluster_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record, with all rows of a qualification key in one partition, sorted by key."""
    df = sectors(spark, data_dir)
    return df.repartition(*QUAL_KEYS).sortWithinPartitions(*QUAL_KEYS)


STORE_TABLE = "sector_errors_store"


def store_partitioned(df: DataFrame, folder: str) -> None:
    """Write records as Avro files in ``product=/qual=/variant=/test=`` folders."""
    df.repartition(*QUAL_KEYS).write.mode("overwrite").format(AVRO_FORMAT).partitionBy(*QUAL_KEYS).save(folder)


def register_partitioned(spark: SparkSession, name: str, folder: str, data_schema: str) -> None:
    """Declare an external Avro table over ``folder`` and discover its partition folders."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"""
        CREATE TABLE {name} ({data_schema}, product STRING, qual STRING, variant STRING, test STRING)
        USING `{AVRO_FORMAT}` PARTITIONED BY (product, qual, variant, test) LOCATION '{folder}'
        """
    )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def partitioned_store_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    df = sectors(spark, data_dir)
    target = folder or shared_folder(spark, "sector-store")
    store_partitioned(df, target)
    data_cols = [f for f in df.schema.fields if f.name not in QUAL_KEYS]
    register_partitioned(spark, STORE_TABLE, target, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols))
    return spark.table(STORE_TABLE).groupBy(*QUAL_KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("avro_file_name").alias("files_named")
    )


def failed_block_addresses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    blocks = read_table(spark, data_dir, "failed_blocks")
    pieces = F.split(F.col("addresses"), ";", -1)
    return blocks.select("lot", "item", "x", "y", F.posexplode(pieces).alias("pos", "address")).select(
        "lot", "item", "x", "y", F.col("pos").cast("int"), "address"
    )


def failed_block_die_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed-block records joined to dies on lot, coordinates and the wafer-number suffix.

    The suffix is computed once per die as a join key, so the match is an equi-join on four
    keys that Spark hashes and shuffles on, not a filtered product.
    """
    blocks = read_table(spark, data_dir, "failed_blocks").select("lot", "item", "x", "y", "addresses")
    dies = read_table(spark, data_dir, "wafer_tests").select(
        F.col("lot_id").alias("lot"),
        F.col("die_x").alias("x"),
        F.col("die_y").alias("y"),
        F.when(F.length("wafer_id") >= 2, F.substring("wafer_id", -2, 2)).alias("item"),
        "device_id",
        "wafer_id",
        "bin",
    )
    return blocks.join(dies, ["lot", "x", "y", "item"]).select("lot", "item", "x", "y", "addresses", "device_id", "wafer_id", "bin")


def failed_block_repeaters_job(spark: SparkSession, data_dir: str, min_dies: int = 2) -> DataFrame:
    """Block addresses that fail on at least ``min_dies`` dies of a lot: systematic defects.

    ``die_share`` is their share of all dies of the lot that have a record, failing or not.
    """
    blocks = read_table(spark, data_dir, "failed_blocks")
    dies = blocks.select("lot", "item", "x", "y").distinct().groupBy(F.col("lot").alias("_lot")).agg(F.count("*").alias("lot_dies"))
    failed = blocks.select("lot", "item", "x", "y", F.explode(F.split("addresses", ";", -1)).alias("address")).where("address <> ''").distinct()
    wafers = failed.groupBy("lot", "address", "item").agg(F.count("*").alias("dies"))
    repeated = wafers.groupBy("lot", "address").agg(F.sum("dies").alias("dies"), F.count("item").alias("wafers")).where(F.col("dies") >= min_dies)
    joined = repeated.join(dies, F.col("lot").eqNullSafe(F.col("_lot")))
    return joined.select("lot", "address", "dies", "wafers", (F.col("dies") / F.col("lot_dies")).alias("die_share"))


# Reference SQL (DuckDB) for the jobs above, over views named like the tables.
_FBC_SQL = "CASE WHEN regexp_full_match(trim(raw), '[+-]?[0-9]+') THEN TRY_CAST(trim(raw) AS INTEGER) END"
_LONG_SQL = (
    "SELECT product, qual, variant, test, cycle, page_type, sector_size, " + _FBC_SQL + " AS fbc FROM ("
    + " UNION ALL ".join(
        f"SELECT product, qual, variant, test, cycle, page_type, sector_size, s{i} AS raw FROM sector_errors" for i in range(8)
    )
    + ")"
)

SECTOR_FAIL_BIT_FREQUENCY_SQL = f"""
SELECT product, qual, variant, test, cycle, page_type, sector_size, fbc, count(*) AS rows
FROM ({_LONG_SQL}) GROUP BY ALL
"""

SECTOR_SCRIPT_AGGREGATE_SQL = f"""
SELECT product, qual, variant, test, cycle, page_type, sector_size, count(fbc) AS n, min(fbc) AS min_fbc, max(fbc) AS max_fbc,
  CAST(floor(sum(fbc) / count(fbc)) AS BIGINT) AS avg_floor, quantile_cont(CAST(fbc AS DOUBLE), 0.5) AS median
FROM ({_LONG_SQL}) WHERE fbc IS NOT NULL GROUP BY ALL
"""

SECTOR_FILE_PREFIXES_SQL = """
SELECT substring(avro_file_name, 1, 5) AS prefix, count(DISTINCT avro_file_name) AS files, count(*) AS rows
FROM sector_errors WHERE substring(avro_file_name, 1, 5) LIKE 'QF%' GROUP BY 1
"""

SECTOR_MAP_EXPLODE_SQL = (
    "SELECT avro_file_name, product, qual, variant, test, cycle, key_a, value_a, key_b, value_b FROM sector_errors, "
    "(SELECT unnest(['s0','s1','s2','s3']) AS key_a) ka, (SELECT unnest(['s4','s5','s6','s7']) AS key_b) kb, "
    "LATERAL (SELECT CASE key_a WHEN 's0' THEN s0 WHEN 's1' THEN s1 WHEN 's2' THEN s2 ELSE s3 END AS value_a, "
    "CASE key_b WHEN 's4' THEN s4 WHEN 's5' THEN s5 WHEN 's6' THEN s6 ELSE s7 END AS value_b)"
)

SECTOR_PARTITIONED_STORE_SQL = """
SELECT product, qual, variant, test, count(*) AS rows, count(DISTINCT avro_file_name) AS files_named
FROM sector_errors GROUP BY 1, 2, 3, 4
"""

SECTOR_CLUSTER_ROWS_SQL = "SELECT * FROM sector_errors"

FAILED_BLOCK_ADDRESSES_SQL = """
SELECT lot, item, x, y, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos, unnest(parts) AS address
FROM (SELECT lot, item, x, y, string_split(addresses, ';') AS parts FROM failed_blocks WHERE addresses IS NOT NULL)
"""

FAILED_BLOCK_DIE_MATCH_SQL = """
SELECT f.lot, f.item, f.x, f.y, f.addresses, w.device_id, w.wafer_id, w.bin
FROM failed_blocks f JOIN wafer_tests w
  ON f.lot = w.lot_id AND f.x = w.die_x AND f.y = w.die_y AND length(w.wafer_id) >= 2 AND f.item = right(w.wafer_id, 2)
"""

SECTOR_FAILURE_RATES_SQL = (
    "WITH l AS ("
    + " UNION ALL ".join(f"SELECT product, qual, variant, test, cycle, page_type, sector_size, trim(s{i}, ' \t\n\r') AS raw FROM sector_errors" for i in range(8))
    + """), g AS (
  SELECT product, qual, variant, test, cycle, page_type, sector_size, CAST(raw AS BIGINT) AS fbc, count(*) AS n
  FROM l WHERE regexp_full_match(raw, '[0-9]{1,18}') GROUP BY ALL),
r AS (SELECT * EXCLUDE n, CAST(sum(n) OVER w AS BIGINT) AS sectors, CAST(sum(n) OVER (w ORDER BY fbc DESC) AS BIGINT) AS failing
      FROM g WINDOW w AS (PARTITION BY product, qual, variant, test, cycle, page_type, sector_size))
SELECT *, CASE WHEN sector_size > 0 THEN fbc / (8 * sector_size) END AS ber, failing / sectors AS sfr FROM r
"""
)

FAILED_BLOCK_REPEATERS_SQL = """
WITH a AS (SELECT DISTINCT lot, item, x, y, unnest(string_split(addresses, ';')) AS address FROM failed_blocks),
d AS (SELECT lot, count(*) AS lot_dies FROM (SELECT DISTINCT lot, item, x, y FROM failed_blocks) GROUP BY lot)
SELECT a.lot, a.address, count(*) AS dies, count(DISTINCT a.item) AS wafers, count(*) / any_value(d.lot_dies) AS die_share
FROM a JOIN d ON a.lot IS NOT DISTINCT FROM d.lot WHERE a.address <> '' GROUP BY a.lot, a.address HAVING count(*) >= 2
"""
