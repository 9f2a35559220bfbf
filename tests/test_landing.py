"""Landing-zone jobs against DuckDB, the re-chunker against a plain Python packer, and the
forward fill across block boundaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from quarry.operators.rowindex import carry_forward


def _python_rechunk(kept_rows, max_bytes):
    out = []
    by_path = {}
    for r in sorted(kept_rows, key=lambda r: (r[0], r[1])):
        by_path.setdefault(r[0], []).append(r)
    for path, rows in by_path.items():
        head = [r[3] for r in rows if r[2] == "header"]
        chunks, cur, used = [], [], 0
        for r in rows:
            if r[2] != "detail":
                continue
            size = len(r[3].encode("utf-8")) + 1
            if cur and used + size > max_bytes:
                chunks.append(cur)
                cur, used = [], 0
            cur.append(r[3])
            used += size
        if cur:
            chunks.append(cur)
        for c, body in enumerate(chunks, 1):
            lines = ["#Header Start", *head, "#Header End", "#Detail Start", *body, "#Detail End"]
            out += [(path, c, i + 1, t) for i, t in enumerate(lines)]
    return sorted(out)


def test_forward_fill_crosses_blocks(spark):
    rows = [("a", i, "x" if i == 3 else ("y" if i == 40 else None)) for i in range(1, 60)]
    rows += [("b", i, None) for i in range(1, 5)]
    df = spark.createDataFrame(rows, "g string, n long, v string")
    got = {(r["g"], r["n"]): r["f"] for r in carry_forward(df, ["g"], "n", "v", "f", block=8).collect()}
    for (g, n), f in got.items():
        want = None if g == "b" or n < 3 else ("x" if n < 40 else "y")
        assert f == want, (g, n, f)
