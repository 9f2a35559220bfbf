"""Price-bar jobs against DuckDB over the same tables, and on the odd copy."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows
from quarry.plans import prices

CASES = [
    (prices.lag_lead_job, prices.PRICE_LAG_LEAD_SQL),
    (prices.partition_stats_job, prices.PRICE_PARTITION_STATS_SQL),
    (prices.running_volume_job, prices.PRICE_RUNNING_VOLUME_SQL),
    (prices.vwap_job, prices.PRICE_VWAP_SQL),
    (prices.top_volume_days_job, prices.PRICE_TOP_VOLUME_DAYS_SQL),
    (prices.close_pivot_job, prices.PRICE_CLOSE_PIVOT_SQL),
    (prices.csv_round_trip_job, prices.PRICE_CSV_ROUND_TRIP_SQL),
    (prices.monthly_bars_job, prices.PRICE_MONTHLY_BARS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_rankings_match_sql_on_untied_columns(spark, sf001):
    # rank, dense rank, cume_dist and percent rank do not depend on tie order; row number and
    # quintile do only among rows equal in close, date and open, which the data does not hold.
    assert_same_rows(prices.rankings_job(spark, sf001), prices.PRICE_RANKINGS_SQL, sf001)


def test_odd_tables(spark, odd):
    for job, sql in CASES:
        if job is prices.close_pivot_job:
            continue
        assert_same_rows(job(spark, odd), sql, odd)


def test_running_volume_shares_ties(spark):
    rows = [("2020-01-0%d" % d, "T", 1.0, 1.0, 1.0, 1.0, v) for d, v in zip(range(1, 6), ["10", "20", " 20", "30", "x"])]
    df = spark.createDataFrame(rows, "trade_date string, ticker string, open double, high double, low double, close double, volume string")
    import tempfile

    folder = tempfile.mkdtemp(prefix="bars-")
    df.write.mode("overwrite").parquet(f"{folder}/price_bars.parquet")
    got = {r["trade_date"].day: r["running_volume"] for r in prices.running_volume_job(spark, folder).collect()}
    assert got == {1: 10, 2: 50, 3: 50, 4: 80, 5: None}


def test_pivot_rejects_conflicting_cells(spark):
    import tempfile

    rows = [("2020-01-02", "AAAA", 1.0, 1.0, 1.0, 1.0, "1"), ("2020-01-02", "AAAA", 1.0, 1.0, 1.0, 2.0, "1")]
    df = spark.createDataFrame(rows, "trade_date string, ticker string, open double, high double, low double, close double, volume string")
    folder = tempfile.mkdtemp(prefix="bars-")
    df.write.mode("overwrite").parquet(f"{folder}/price_bars.parquet")
    with pytest.raises(prices.ConflictingValues):
        prices.close_pivot_job(spark, folder)
