"""Current-trace operators: parse capture lines, window sums, superposition and peaks.

A trace is long form ``(trace_id, pos, value)``. Windows over a trace are computed on
fixed-size chunks of positions, each chunk carrying a halo of the next ``max(width) - 1``
samples, so a trace of any length is spread over many tasks and no window partition
holds a whole trace.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quarry.operators.rowindex import carry_forward, number_within_groups
from quarry.session import ship_package

# A decimal number, optionally signed, with an optional exponent ("27.1", "-3", ".5", "2.7e+01").
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Capture files whose name contains this marker are second-channel captures.
SECOND_CHANNEL_MARKER = "X2"


def sample_field(line_col: str = "line"):
    """The second whitespace field of a capture line as a finite double, else NULL.

    One regular-expression extraction finds the field (fields are separated by spaces or
    tabs, lines may be padded), so the parse stays cheap even where the optimizer copies it
    into a pushed-down filter.
    """
    second = F.regexp_extract(F.col(line_col), r"^\s*\S+[ \t]+(\S+)", 1)
    parsed = F.when(second.rlike(DECIMAL_PATTERN), second.try_cast("double"))
    return F.when(F.abs(parsed) < F.lit(float("inf")), parsed)


def parse_capture_lines(lines: DataFrame, marker: str = SECOND_CHANNEL_MARKER) -> DataFrame:
    """Raw lines ``(source_file, line_no, line)`` of kept files with their parsed sample.

    Files whose name contains ``marker`` (case-sensitive) are skipped. ``value`` is NULL for
    lines that are not samples.
    """
    kept = lines.where(~F.col("source_file").contains(marker))
    return kept.select("source_file", "line_no", "line", sample_field("line").alias("value"))


def trace_samples(lines: DataFrame, marker: str = SECOND_CHANNEL_MARKER) -> DataFrame:
    """One row per sample: ``trace_id``, ``pos`` (0-based, gap-free, in line order), ``value``."""
    parsed = parse_capture_lines(lines, marker).where(F.col("value").isNotNull())
    numbered = number_within_groups(parsed, ["source_file"], "line_no", out="pos")
    return numbered.select(F.col("source_file").alias("trace_id"), "pos", "value")


def rejected_lines(lines: DataFrame, marker: str = SECOND_CHANNEL_MARKER) -> DataFrame:
    """Lines of kept files that carry no numeric sample, for quarantine."""
    parsed = parse_capture_lines(lines, marker)
    return parsed.where(F.col("value").isNull()).select("source_file", "line_no", "line")


def file_inventory(lines: DataFrame, marker: str = SECOND_CHANNEL_MARKER) -> DataFrame:
    """Per capture file: lines, samples, rejected lines, whether trace jobs skip it, last line."""
    is_sample = sample_field("line").isNotNull()
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_sample).alias("samples"),
        F.count_if(~is_sample).alias("rejected"),
        F.max("line_no").cast("int").alias("last_line_no"),
    ).select(
        "source_file",
        "lines",
        "samples",
        "rejected",
        F.col("source_file").contains(marker).alias("excluded"),
        "last_line_no",
    )


def zero_suppress(samples: DataFrame, threshold: float = 15.0, value_col: str = "value") -> DataFrame:
    """Zero every sample below ``threshold`` (signed comparison); equal samples are kept."""
    v = F.col(value_col)
    return samples.withColumn(value_col, F.when(v < F.lit(threshold), F.lit(0.0)).otherwise(v))


def forward_sums(values: np.ndarray, width: int) -> np.ndarray:
    """The sum of ``width`` values from each place on; values past the end count as zero.

    A window is the end of one block of ``width`` values and the beginning of the next, so two
    running sums within blocks give all windows, whatever their width.
    """
    blocks = np.zeros((len(values) // width + 2, width))
    blocks.ravel()[: len(values)] = values
    from_begin = np.cumsum(blocks, axis=1).ravel()
    to_end = np.cumsum(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    place = np.arange(len(values))
    return to_end[place] + np.where(place % width, from_begin[place + width - 1], 0.0)


def forward_window_sums(
    samples: DataFrame,
    key_cols: Sequence[str],
    pos_col: str,
    value_col: str,
    widths: Sequence[int],
    chunk: int | None = None,
) -> DataFrame:
    """For each sample, the sums of the values at ``pos .. pos + n - 1`` for every width ``n``.

    Positions must be consecutive integers within each key. Missing positions past the end
    count as zero, so every sample keeps its row. Output columns are ``sum_<n>``; samples
    keep their key, position and value columns.

    Only values inside a window enter its sum, so one huge sample leaves other windows exact.
    """
    ship_package(samples.sparkSession)
    widths = tuple(widths)
    halo = max(widths) - 1
    size = chunk or max(8192, 8 * (halo + 1))
    pos = F.col(pos_col)
    home_chunk = F.floor(pos / F.lit(size))
    chunks = F.when(pos - home_chunk * F.lit(size) < F.lit(halo), F.array(home_chunk, home_chunk - 1)).otherwise(
        F.array(home_chunk)
    )
    kept = samples.select(*key_cols, pos_col, value_col)
    columns = kept.columns
    spread = kept.withColumn("_home", home_chunk).withColumn("_chunk", F.explode(chunks))

    def sum_chunk(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(pos_col)
        values = pc.fill_null(rows[value_col], 0).to_numpy().astype(np.float64)
        # The halo follows the chunk's own rows.
        own = pc.sum(pc.equal(rows["_home"], rows["_chunk"])).as_py() or 0
        out = rows.select(columns).slice(0, own)
        for n in widths:
            out = out.append_column(f"sum_{n}", pa.array(forward_sums(values, n)[:own]))
        return out

    schema = StructType([*kept.schema.fields, *[StructField(f"sum_{n}", DoubleType()) for n in widths]])
    return spread.groupBy(*key_cols, "_chunk").applyInArrow(sum_chunk, schema)


def moving_average(samples: DataFrame, width: int = 20, key_col: str = "trace_id") -> DataFrame:
    """Forward moving average zero-padded at the end: the divisor is always ``width``."""
    sums = forward_window_sums(samples, [key_col], "pos", "value", [width])
    return sums.select(key_col, "pos", (F.col(f"sum_{width}") / F.lit(float(width))).alias("moving_avg"))


def peak_moving_averages(
    samples: DataFrame,
    key_cols: Sequence[str],
    pos_col: str = "pos",
    value_col: str = "value",
    widths: Sequence[int] = (20, 100, 400),
) -> DataFrame:
    """Per key: sample count and the largest forward moving average for each width (``peak_<n>``)."""
    sums = forward_window_sums(samples, key_cols, pos_col, value_col, widths)
    return sums.groupBy(*key_cols).agg(
        F.count(F.lit(1)).cast("int").alias("samples"),
        *[F.max(F.col(f"sum_{n}") / F.lit(float(n))).alias(f"peak_{n}") for n in widths],
    )


def with_reverse_position(samples: DataFrame, key_col: str = "trace_id") -> DataFrame:
    """Add ``rpos``: samples numbered from the end of their trace (0 is the last sample)."""
    lengths = samples.groupBy(key_col).agg(F.max("pos").alias("_last"))
    return samples.join(lengths, key_col).withColumn("rpos", (F.col("_last") - F.col("pos")).cast("int")).drop("_last")


def first_traces(samples: DataFrame, cap: int, key_col: str = "trace_id") -> DataFrame:
    """The ``cap`` smallest trace ids in ascending string order (a bounded top-k)."""
    return samples.select(key_col).distinct().orderBy(key_col).limit(cap)


def superpose_pairs(samples: DataFrame, cap: int = 100, key_col: str = "trace_id") -> DataFrame:
    """Every ordered pair of the first ``cap`` traces, aligned at their ends and added.

    One row per ``(trace_a, trace_b, rpos)`` with ``rpos`` counted from the common end. The
    join key is the reverse position, so each join group holds at most ``cap`` samples per
    side and the pairs are formed where the data lies.
    """
    kept = F.broadcast(first_traces(samples, cap, key_col))
    chosen = with_reverse_position(samples.join(kept, key_col, "left_semi"), key_col)
    a = chosen.select(F.col(key_col).alias("trace_a"), "rpos", F.col("value").alias("_va"))
    b = chosen.select(F.col(key_col).alias("trace_b"), "rpos", F.col("value").alias("_vb"))
    return a.join(b, "rpos").select("trace_a", "trace_b", "rpos", (F.col("_va") + F.col("_vb")).alias("value"))


def pulses(samples: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Longest runs of samples that are not below ``threshold``: one row for each pulse, with its
    number in the trace, start, length, peak and area.

    The samples of a pulse share the last sample below the threshold before them. That is found
    block by block, so a long trace is worked on by many tasks.
    """
    below = samples.withColumn("_below", F.when(F.col("value") < threshold, F.col("pos")))
    marked = carry_forward(below, ["trace_id"], "pos", "_below", "_after")
    found = marked.where(F.col("value") >= threshold).groupBy("trace_id", "_after").agg(
        F.min("pos").alias("start_pos"), F.count("pos").cast("int").alias("samples"), F.min(F.struct((-F.col("value")).alias("v"), "pos")).alias("_peak"), F.sum("value").alias("area")
    )
    numbered = number_within_groups(found, ["trace_id"], "start_pos", out="_number")
    return numbered.select(
        "trace_id", (F.col("_number") + 1).alias("pulse_no"), "start_pos", "samples", (-F.col("_peak.v")).alias("peak"), F.col("_peak.pos").alias("peak_pos"), "area"
    )
