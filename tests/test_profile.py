"""Column profiles on made-up cells, and on the raw tables against DuckDB."""

from __future__ import annotations

import pytest

from quarry.plans.profile import TABLES, profile_columns, table_profile_job
from table_checks import duck


def test_cells_that_are_numbers(spark):
    texts = ["1", " +2.5\t", ".5", "3.", "-1e2", "", None, "NaN", "1d", "0x1F", "1 2", "1e999", "١"]
    doubles = [1.0, float("nan"), float("inf"), None] + [2.0] * 9
    table = spark.createDataFrame(list(zip(texts, doubles, [True] * 13)), "a string, `b.c` double, d boolean")
    found = {r.column_name: tuple(r)[2:] for r in profile_columns(table, "t").collect()}
    assert found == {"a": (13, 1, 5, pytest.approx(-93 / 5)), "b.c": (13, 2, 10, 1.9), "d": (13, 0, 0, None)}
    assert [r.column_name for r in profile_columns(table, "t", "[ad]").collect()] == ["a", "d"]
    assert profile_columns(table, "t", "x").count() == 0
    assert [tuple(r)[2:] for r in profile_columns(table.limit(0), "t", "a").collect()] == [(0, 0, 0, None)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profile_of_raw_tables(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = table_profile_job(spark, data).collect()
    con = duck(data)
    for r in rows:
        column = f'"{r.column_name}"'
        kind = con.execute(f"SELECT typeof({column}) FROM {r.table_name} LIMIT 1").fetchone()[0]
        if kind == "VARCHAR":
            text = f"trim({column}, ' \t\n\r\f\v')"
            number = f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({text} AS DOUBLE) END"
        else:
            number = f"CASE WHEN isfinite(CAST({column} AS DOUBLE)) THEN CAST({column} AS DOUBLE) END"
        nulls = f"{column} IS NULL" + (f" OR isnan({column})" if kind == "DOUBLE" else "")
        expected = con.execute(f"SELECT count(*), count(*) FILTER (WHERE {nulls}), count({number}), avg({number}) FROM {r.table_name}").fetchone()
        assert (r.rows, r.nulls, r.numbers) == expected[:3] and r.mean == pytest.approx(expected[3]), r
    assert len(rows) == sum(len(con.execute(f"SELECT * FROM {t} LIMIT 0").description) for t in TABLES)
