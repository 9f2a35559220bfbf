"""User-code jobs: script transform and group reducer against DuckDB, batch mapping against
the JVM-side parser, record mapping against batch mapping."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows
from quarry.operators.traces import sample_field
from quarry.plans import user_code as U
from quarry.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_script_transform(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(U.script_transform_job(spark, data), U.SCRIPT_TRANSFORM_SQL, data)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_group_reduce(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(U.group_reduce_job(spark, data), U.GROUP_REDUCE_SQL, data)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_map_rows_agrees_with_jvm_parser(spark, request, folder):
    data = request.getfixturevalue(folder)
    mapped = U.map_rows_job(spark, data)
    jvm = read_table(spark, data, "trace_lines").select("source_file", "line_no", sample_field("line").alias("jvm"))
    j = mapped.join(jvm, ["source_file", "line_no"])
    assert j.count() == jvm.count() == mapped.count()
    assert j.where(~F.col("value").eqNullSafe(F.col("jvm"))).count() == 0


def test_map_records_matches_batches(spark, sf001):
    lines = read_table(spark, sf001, "trace_lines").select("source_file", "line_no", "line").limit(2000)

    def one(r):
        return {"source_file": r["source_file"], "line_no": r["line_no"], "n_chars": len(r["line"])}

    got = U.map_records(lines, one, "source_file string, line_no int, n_chars int")
    want = lines.select("source_file", "line_no", F.length("line").alias("n_chars"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
