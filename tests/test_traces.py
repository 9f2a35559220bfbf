"""Trace jobs against DuckDB and against small hand-checked traces."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import traces as T
from quarry.operators.quantiles import tail_quantiles
from quarry.operators.rowindex import spread_blocks


def _samples(spark, traces: dict[str, list[float]]):
    rows = [(tid, i, float(v)) for tid, vals in traces.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "trace_id string, pos int, value double")


def test_parse_dirty_lines(spark):
    lines = spark.createDataFrame(
        [
            ("a.txt", 1, "0 1.5"),
            ("a.txt", 2, "  0.1\t\t-2.5e+01  "),
            ("a.txt", 3, "0.2"),
            ("a.txt", 4, ""),
            ("a.txt", 5, "0.3 abc"),
            ("a.txt", 6, "0.4 1e999"),
            ("a.txt", 7, "0.5   3"),
            ("capX2.txt", 1, "0 9"),
        ],
        "source_file string, line_no int, line string",
    )
    got = [tuple(r) for r in T.trace_samples(lines).orderBy("pos").collect()]
    assert got == [("a.txt", 0, 1.5), ("a.txt", 1, -25.0), ("a.txt", 2, 3.0)]
    inv = {r.source_file: r for r in T.file_inventory(lines).collect()}
    assert (inv["a.txt"].lines, inv["a.txt"].samples, inv["a.txt"].rejected) == (7, 3, 4)
    assert inv["capX2.txt"].excluded and inv["capX2.txt"].samples == 1


def test_numbering_spans_blocks(spark):
    lines = spark.createDataFrame(
        [("f", i, f"0 {i}" if i % 3 else "junk") for i in range(1, 300)], "source_file string, line_no int, line string"
    )
    parsed = T.parse_capture_lines(lines).where("value is not null")
    from quarry.operators.rowindex import number_within_groups

    got = number_within_groups(parsed, ["source_file"], "line_no", block=16).orderBy("line_no").collect()
    assert [r.pos for r in got] == list(range(len(got)))
    assert [int(r.value) for r in got] == [i for i in range(1, 300) if i % 3]


def test_moving_average_golden(spark):
    got = T.moving_average(_samples(spark, {"t": [1, 5, 2, 8, 3]}), width=2).orderBy("pos").collect()
    assert [r.moving_avg for r in got] == [3.0, 3.5, 5.0, 5.5, 1.5]


def test_peaks_golden_and_chunk_edges(spark):
    peaks = {r.trace_id: r for r in T.peak_moving_averages(_samples(spark, {"a": [-4, -6, -2]}), ["trace_id"], widths=[2]).collect()}
    assert peaks["a"].peak_2 == -1.0
    peaks = T.peak_moving_averages(_samples(spark, {"b": [3, 6]}), ["trace_id"], widths=[4]).collect()
    assert peaks[0].peak_4 == 2.25
    rng = np.random.default_rng(7)
    vals = rng.normal(size=500).round(3)
    df = _samples(spark, {"c": vals.tolist()})
    sums = T.forward_window_sums(df, ["trace_id"], "pos", "value", [7, 40], chunk=50).orderBy("pos").toPandas()
    padded = np.concatenate([vals, np.zeros(40)])
    for n in (7, 40):
        want = np.array([padded[k : k + n].sum() for k in range(len(vals))])
        np.testing.assert_allclose(sums[f"sum_{n}"].to_numpy(), want, atol=1e-9)


def test_superposition_golden(spark):
    got = T.superpose_pairs(_samples(spark, {"a": [1, 2, 3, 4], "b": [10, 20]}), cap=10)
    rows = {(r.trace_a, r.trace_b): [] for r in got.collect()}
    for r in got.orderBy(F.desc("rpos")).collect():
        rows[(r.trace_a, r.trace_b)].append(r.value)
    assert rows[("a", "b")] == [13.0, 24.0] and rows[("b", "a")] == [13.0, 24.0]
    assert rows[("a", "a")] == [2.0, 4.0, 6.0, 8.0]


def test_tail_quantiles_golden(spark):
    df = spark.range(10).select(F.col("id").cast("double").alias("x"))
    lo = tail_quantiles(df, ["x"], [0.01], "lower").collect()[0].x
    hi = tail_quantiles(df, ["x"], [0.01], "upper").collect()[0].x
    assert lo == pytest.approx(0.09) and hi == pytest.approx(8.91)


def _brute_report(traces: dict[str, np.ndarray], cap: int, rounds: int, widths, probs):
    members = [((k,), traces[k]) for k in sorted(traces)[:cap]]
    out = []
    level = 1
    for _ in range(rounds):
        level *= 2
        pairs = []
        for ia, va in members:
            for ib, vb in members:
                m = min(len(va), len(vb))
                pairs.append((ia + ib, va[len(va) - m :] + vb[len(vb) - m :]))
        for p in probs:
            row = [level, p]
            for n in widths:
                peaks = [max(np.concatenate([v, np.zeros(n)])[k : k + n].sum() / n for k in range(len(v))) for _, v in pairs]
                row.append(float(np.quantile(np.array(peaks), 1 - p)))
            out.append(row)
        members = sorted(pairs, key=lambda x: x[0])[:cap]
    return out


def test_one_huge_sample_leaves_later_windows_exact(spark):
    df = _samples(spark, {"a": [1.0] * 5 + [1e17] + [1.0] * 60})
    got = [r.sum_4 for r in T.forward_window_sums(df, ["trace_id"], "pos", "value", [4], chunk=16).orderBy("pos").collect()]
    assert got[:2] == [4.0, 4.0]
    assert got[6:63] == [4.0] * 57
    assert got[63:] == [3.0, 2.0, 1.0]


def test_pulses_of_a_small_trace(spark):
    samples = _samples(spark, {"a": [3, 20, 15, 9, 40], "b": [1, 2], "c": [15, 16, 16]})
    found = sorted(tuple(r) for r in T.pulses(samples).collect())
    assert found == [("a", 1, 1, 2, 20.0, 1, 35.0), ("a", 2, 4, 1, 40.0, 4, 40.0), ("c", 1, 0, 3, 16.0, 1, 47.0)]


def test_blocks_are_dealt_to_all_shuffle_partitions(spark):
    rows = spark.range(1000).select(F.lit("a").alias("trace_id"), F.floor(F.col("id") / 10).alias("_blk"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spread_blocks(rows, ["trace_id"]).rdd.getNumPartitions() == partitions
