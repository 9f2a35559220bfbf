"""Star-schema jobs over customers, orders, line items, parts, suppliers and nations:
as-of lookups, revision joins, arg-max with ties, bridge walks, semi joins, key audits,
cascading deletes and the two small lookup products.

Every job is a declarative plan; joins are left to Catalyst and adaptive execution, except
where one side is a single row or a fixed lookup table, which is broadcast by name.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import shared_folder
from quarry.sources.tables import read_table

DEFAULT_AS_OF = datetime.datetime(1998, 12, 31, 23, 59, 59)


def latest_as_of(df: DataFrame, key: str, time_col: str, at: datetime.datetime, tie: str) -> DataFrame:
    """Per ``key``, the row with the latest ``time_col`` on or before ``at`` (largest ``tie``
    on equal times); rows with a NULL key are ignored.

    Written as an arg-max aggregate over a struct, so it is combined map-side: each task
    keeps one row per key before the shuffle, and a key with many rows costs no more than
    any other.
    """
    cols = [c for c in df.columns if c != key]
    ordered = F.struct(F.col(time_col).alias("_t"), F.col(tie).alias("_k"), *[F.col(c) for c in cols])
    best = df.where(F.col(key).isNotNull() & (F.col(time_col) <= F.lit(at))).groupBy(key).agg(F.max(ordered).alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def latest_order_as_of_job(spark: SparkSession, data_dir: str, at: datetime.datetime = DEFAULT_AS_OF) -> DataFrame:
    orders = read_table(spark, data_dir, "orders").select("o_custkey", "o_orderkey", "o_orderdate", "o_totalprice")
    latest = latest_as_of(orders, "o_custkey", "o_orderdate", at, "o_orderkey")
    return latest.select("o_custkey", "o_orderkey", F.col("o_orderdate").cast("timestamp_ntz"), "o_totalprice")


def full_revision_join(
    parents: DataFrame, children: DataFrame, key: str, child_key: str, child_id: str, revision: int, parent_order: list[Column], child_order: list[Column]
) -> DataFrame:
    """Full outer join of the parents of one ``revision`` with children of revisions up to it.

    Both tables have a ``revision``. A pair stays when either side ranks first in its entity: the
    newest revision does, and within one revision the given order decides.
    """
    newest = F.col("revision").desc()
    p = parents.where(F.col("revision") == revision).withColumn("parent_rank", F.row_number().over(Window.partitionBy(key).orderBy(newest, *parent_order)))
    c = children.where(F.col("revision") <= revision).withColumn(
        "child_rank", F.row_number().over(Window.partitionBy(child_key, child_id).orderBy(newest, *child_order))
    )
    joined = p.drop("revision").join(c.drop("revision"), p[key] == c[child_key], "full")
    return joined.where((F.col("parent_rank") == 1) | (F.col("child_rank") == 1))


def order_revision_full_join_job(spark: SparkSession, data_dir: str, revision: int = 1998) -> DataFrame:
    """Orders placed in one year against the line items shipped up to that year."""
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_orderdate", "o_orderstatus", F.year("o_orderdate").alias("revision"))
    lines = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_linenumber", "l_shipdate", "l_linestatus", F.year("l_shipdate").alias("revision"))
    by_date = lambda date, status: [F.col(date).desc(), F.col(status).asc_nulls_first()]
    j = full_revision_join(
        orders, lines, "o_orderkey", "l_orderkey", "l_linenumber", revision, by_date("o_orderdate", "o_orderstatus"), by_date("l_shipdate", "l_linestatus")
    )
    return j.select(
        "o_orderkey", F.col("o_orderdate").cast("timestamp_ntz"), "o_orderstatus", "parent_rank",
        "l_orderkey", "l_linenumber", F.col("l_shipdate").cast("timestamp_ntz"), "l_linestatus", "child_rank",
    )


def customer_max_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, every order at its highest price; customers without a priced order once."""
    customer = read_table(spark, data_dir, "customer").select("c_custkey", "c_name")
    orders = read_table(spark, data_dir, "orders").select("o_custkey", "o_orderkey", "o_totalprice")
    top = orders.where(F.col("o_totalprice").isNotNull()).groupBy("o_custkey").agg(F.max("o_totalprice").alias("max_price"))
    at_top = orders.join(top, "o_custkey").where(F.col("o_totalprice") == F.col("max_price"))
    return customer.join(at_top, customer["c_custkey"] == at_top["o_custkey"], "left").select(
        "c_custkey", "c_name", "o_orderkey", "max_price"
    )


def part_supplier_bridge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    part = read_table(spark, data_dir, "part")
    target = part.where(F.col("p_retailprice").isNotNull()).agg(
        F.min(F.struct((-F.col("p_retailprice")).alias("p"), F.col("p_partkey").alias("k"))).alias("t")
    ).select(F.col("t.k").alias("l_partkey"))
    lines = read_table(spark, data_dir, "lineitem").select("l_partkey", "l_suppkey")
    # ``target`` is one row: a broadcast semi join keeps the line items of that part.
    linked = lines.join(F.broadcast(target), "l_partkey", "left_semi").groupBy("l_suppkey").agg(F.count(F.lit(1)).alias("lines"))
    supplier = read_table(spark, data_dir, "supplier").select("s_suppkey", "s_name", "s_nationkey")
    nation = read_table(spark, data_dir, "nation").select("n_nationkey", "n_name")
    return (
        supplier.join(linked, supplier["s_suppkey"] == linked["l_suppkey"])
        .join(F.broadcast(nation), supplier["s_nationkey"] == nation["n_nationkey"], "left")
        .select("s_suppkey", "s_name", "n_name", "lines")
    )


def orders_with_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey", "o_orderdate")
    returned = read_table(spark, data_dir, "lineitem").where(F.col("l_returnflag") == "R").select("l_orderkey")
    return orders.join(returned, orders["o_orderkey"] == returned["l_orderkey"], "left_semi").select(
        "o_orderkey", "o_custkey", F.col("o_orderdate").cast("timestamp_ntz")
    )


def key_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "orders").select("o_orderkey")
    lines = read_table(spark, data_dir, "lineitem").select("l_orderkey")
    per_key = orders.groupBy("o_orderkey").agg(F.count(F.lit(1)).alias("rows"))
    null_pk = per_key.where(F.col("o_orderkey").isNull()).select(F.lit("null_primary_key").alias("kind"), F.lit(None).cast("bigint").alias("key"), "rows")
    repeated = per_key.where(F.col("o_orderkey").isNotNull() & (F.col("rows") > 1)).select(
        F.lit("repeated_primary_key").alias("kind"), F.col("o_orderkey").alias("key"), "rows"
    )
    fk = lines.groupBy("l_orderkey").agg(F.count(F.lit(1)).alias("rows"))
    null_fk = fk.where(F.col("l_orderkey").isNull()).select(F.lit("null_foreign_key").alias("kind"), F.lit(None).cast("bigint").alias("key"), "rows")
    orphans = fk.where(F.col("l_orderkey").isNotNull()).join(
        per_key.where(F.col("o_orderkey").isNotNull()), F.col("l_orderkey") == F.col("o_orderkey"), "left_anti"
    ).select(F.lit("orphan").alias("kind"), F.col("l_orderkey").alias("key"), "rows")
    return null_pk.unionByName(repeated).unionByName(null_fk).unionByName(orphans)


def cascade_delete_job(spark: SparkSession, data_dir: str, segment: str = "AUTOMOBILE", out: str | None = None) -> DataFrame:
    """Surviving orders after deleting a segment's customers; surviving customers and line
    items of surviving orders are written beside them."""
    customer = read_table(spark, data_dir, "customer")
    orders = read_table(spark, data_dir, "orders")
    lines = read_table(spark, data_dir, "lineitem")
    doomed = customer.where(F.col("c_mktsegment") == segment).select(F.col("c_custkey").alias("o_custkey")).distinct()
    surviving_orders = orders.join(doomed, "o_custkey", "left_anti").select(*orders.columns)
    target = out or shared_folder(spark, "cascade-delete")
    customer.where(~(F.col("c_mktsegment") == segment) | F.col("c_mktsegment").isNull()).write.mode("overwrite").parquet(f"{target}/customer")
    kept_keys = surviving_orders.select(F.col("o_orderkey").alias("l_orderkey"))
    lines.join(kept_keys, "l_orderkey", "left_semi").write.mode("overwrite").parquet(f"{target}/lineitem")
    surviving_orders.write.mode("overwrite").parquet(f"{target}/orders")
    return surviving_orders.select(
        "o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", F.col("o_orderdate").cast("timestamp_ntz"), "o_orderpriority"
    )


def region_nation_cross_job(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    """Every region paired with every nation, numbered by region then nation key.

    Both inputs are fixed lookup tables (a handful of regions, a few dozen nations); the
    product is the result itself, and the region side is broadcast.
    """
    region = read_table(spark, data_dir, "region").select("r_regionkey", "r_name")
    nation = read_table(spark, data_dir, "nation").select("n_nationkey", "n_name")
    pairs = nation.crossJoin(F.broadcast(region))
    w = Window.orderBy(F.col("r_regionkey").asc_nulls_first(), F.col("n_nationkey").asc_nulls_first())
    out = pairs.select(F.row_number().over(w).cast("bigint").alias("position"), "r_regionkey", "r_name", "n_nationkey", "n_name")
    return out.where(F.col("position") <= limit) if limit is not None else out


def nation_same_region_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    nation = read_table(spark, data_dir, "nation").select("n_nationkey", "n_name", "n_regionkey")
    region = read_table(spark, data_dir, "region").select("r_regionkey", "r_name")
    a = nation.select(F.col("n_nationkey").alias("ka"), F.col("n_name").alias("nation_a"), F.col("n_regionkey").alias("rk"))
    b = nation.select(F.col("n_nationkey").alias("kb"), F.col("n_name").alias("nation_b"), F.col("n_regionkey").alias("rk"))
    pairs = a.join(b, "rk").where(F.col("ka") < F.col("kb"))
    return pairs.join(F.broadcast(region), pairs["rk"] == region["r_regionkey"], "left").select("r_name", "nation_a", "nation_b")


# Reference SQL (DuckDB) for the jobs above, over views named like the tables.
CUSTOMER_LATEST_ORDER_AS_OF_SQL = """
SELECT o_custkey, o_orderkey, o_orderdate, o_totalprice FROM (
  SELECT *, row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate DESC, o_orderkey DESC) AS rn
  FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate <= TIMESTAMP '1998-12-31 23:59:59')
WHERE rn = 1
"""

ORDER_REVISION_FULL_JOIN_SQL = """
WITH p AS (SELECT o_orderkey, o_orderdate, o_orderstatus,
             row_number() OVER (PARTITION BY o_orderkey ORDER BY o_orderdate DESC, o_orderstatus ASC NULLS FIRST) AS parent_rank
           FROM orders WHERE year(o_orderdate) = 1998),
c AS (SELECT l_orderkey, l_linenumber, l_shipdate, l_linestatus,
             row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY l_shipdate DESC, l_linestatus ASC NULLS FIRST) AS child_rank
      FROM lineitem WHERE year(l_shipdate) <= 1998)
SELECT o_orderkey, o_orderdate, o_orderstatus, CAST(parent_rank AS INTEGER) AS parent_rank,
       l_orderkey, l_linenumber, l_shipdate, l_linestatus, CAST(child_rank AS INTEGER) AS child_rank
FROM p FULL OUTER JOIN c ON p.o_orderkey = c.l_orderkey
WHERE parent_rank = 1 OR child_rank = 1
"""

CUSTOMER_MAX_ORDER_SQL = """
WITH m AS (SELECT o_custkey, max(o_totalprice) AS max_price FROM orders GROUP BY 1 HAVING max(o_totalprice) IS NOT NULL),
t AS (SELECT o.o_custkey, o.o_orderkey, m.max_price FROM orders o JOIN m ON o.o_custkey = m.o_custkey AND o.o_totalprice = m.max_price)
SELECT c_custkey, c_name, o_orderkey, max_price FROM customer LEFT JOIN t ON c_custkey = t.o_custkey
"""

PART_SUPPLIER_BRIDGE_SQL = """
WITH t AS (SELECT p_partkey FROM part WHERE p_retailprice IS NOT NULL ORDER BY p_retailprice DESC, p_partkey ASC LIMIT 1),
l AS (SELECT l_suppkey, count(*) AS lines FROM lineitem WHERE l_partkey = (SELECT p_partkey FROM t) GROUP BY 1)
SELECT s_suppkey, s_name, n_name, lines FROM supplier JOIN l ON s_suppkey = l_suppkey
LEFT JOIN nation ON s_nationkey = n_nationkey
"""

ORDERS_WITH_RETURNS_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate FROM orders
WHERE EXISTS (SELECT 1 FROM lineitem WHERE l_orderkey = o_orderkey AND l_returnflag = 'R')
"""

LINEITEM_KEY_AUDIT_SQL = """
SELECT 'null_primary_key' AS kind, CAST(NULL AS BIGINT) AS key, count(*) AS rows FROM orders WHERE o_orderkey IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'repeated_primary_key', o_orderkey, count(*) FROM orders WHERE o_orderkey IS NOT NULL GROUP BY o_orderkey HAVING count(*) > 1
UNION ALL
SELECT 'null_foreign_key', NULL, count(*) FROM lineitem WHERE l_orderkey IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'orphan', l_orderkey, count(*) FROM lineitem WHERE l_orderkey IS NOT NULL
  AND l_orderkey NOT IN (SELECT o_orderkey FROM orders WHERE o_orderkey IS NOT NULL) GROUP BY l_orderkey
"""

CUSTOMER_CASCADE_DELETE_SQL = """
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority FROM orders
WHERE o_custkey IS NULL OR o_custkey NOT IN (SELECT c_custkey FROM customer WHERE c_mktsegment = 'AUTOMOBILE' AND c_custkey IS NOT NULL)
"""

REGION_NATION_CROSS_SQL = """
SELECT row_number() OVER (ORDER BY r_regionkey NULLS FIRST, n_nationkey NULLS FIRST) AS position, r_regionkey, r_name, n_nationkey, n_name
FROM region CROSS JOIN nation
"""

NATION_SAME_REGION_PAIRS_SQL = """
SELECT r_name, a.n_name AS nation_a, b.n_name AS nation_b
FROM nation a JOIN nation b ON a.n_regionkey = b.n_regionkey AND a.n_nationkey < b.n_nationkey
LEFT JOIN region ON a.n_regionkey = r_regionkey
"""
