"""URL filtering by rules, and by two character models where no rule fits.

The URLs that rules allow and those that they block train one variable-order Markov model each.
Any other URL passes if the first model finds it likelier than the second, by more than a
margin for each character that is set on URLs kept out of the training.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir, ship_package
from quarry.sources.tables import read_table

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ORDER = 4
#: URLs that are scored together.
BLOCK = 10_000


def url_host(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits the host or a domain above it, and the path's beginning."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def _sequences(urls: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences that end at each character, by length; first characters; sizes.

    Row k holds the sequences of k + 1 characters as numbers, no two of which are the same, or
    -1 where the URL is too short for one.
    """
    framed = [b"\x02" + u + b"\x03" for u in urls]
    sizes = np.fromiter(map(len, framed), np.int64, len(framed))
    begins = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"".join(framed), np.uint8).astype(np.int64)
    within = np.arange(len(text)) - np.repeat(begins, sizes)
    codes, code = np.full((ORDER + 1, len(text)), -1, np.int64), text.copy()
    for k in range(ORDER + 1):
        if k:
            code[k:] |= text[:-k] << (8 * k)
        codes[k] = np.where(within >= k, code | k << 8 * (ORDER + 1), -1)
    return codes, begins, sizes


def _slices(urls: list[str | None], max_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """``urls`` in runs of about ``max_bytes``; a NULL URL counts as empty."""
    run, size = [], 0
    for url in urls:
        run.append((url or "").encode())
        size += len(run[-1])
        if size >= max_bytes:
            yield run
            run, size = [], 0
    if run:
        yield run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        allowed = batch.column("allowed").to_numpy(zero_copy_only=False)
        begin = 0
        for urls in _slices(batch.column("url").to_pylist()):
            codes, _, sizes = _sequences(urls)
            keys = np.where(codes >= 0, codes * 2 + np.repeat(allowed[begin : begin + len(urls)], sizes), -1)
            keys, found = np.unique(keys[keys >= 0], return_counts=True)
            begin += len(urls)
            yield pa.RecordBatch.from_arrays([pa.array(keys >> 1), pa.array(np.where(keys & 1, 0, found)), pa.array(np.where(keys & 1, found, 0))], ["code", "blocked", "allowed"])


def _number_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each run of up to ``BLOCK`` rows a number of its own."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for begin in range(0, batch.num_rows, BLOCK):
            part = batch.slice(begin, BLOCK)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.full(part.num_rows, number))], [*part.schema.names, "block"])
            number += 1


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct sequences of each block."""
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        for block in np.unique(blocks):
            urls = batch.filter(pa.array(blocks == block)).column("url").to_pylist()
            codes = np.unique(np.concatenate([np.unique(_sequences(part)[0]) for part in _slices(urls)]))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), block)), pa.array(codes)], ["block", "code"])


def likelihood_difference(urls: list[bytes], known: pd.Index, counts: np.ndarray, totals: np.ndarray, smoothing: float = 2.0) -> np.ndarray:
    """Log-likelihood as an allowed URL less that as a blocked one, for each character.

    ``counts`` has a row for blocked and one for allowed URLs, with a column for each ``known``
    sequence and a last one for all others.
    """
    codes, begins, sizes = _sequences(urls)
    likely = np.full((2, codes.shape[1]), 1 / 256)
    before = None
    for k in range(ORDER + 1):
        here = np.flatnonzero(codes[k] >= 0)
        found = counts[:, known.get_indexer(codes[k])]
        context = before[:, here - 1] if k else totals[:, None]
        # A context seen often speaks for itself; a rare one leans on the shorter one.
        likely[:, here] = (np.minimum(found[:, here], context) + smoothing * likely[:, here]) / (context + smoothing)
        before = found
    return np.add.reduceat(np.log(likely[1]) - np.log(likely[0]), begins) / sizes


def _score_block(rows: pa.Table, counted: pa.Table, totals: np.ndarray) -> pa.Table:
    counted = counted.group_by("code").aggregate([("blocked", "max"), ("allowed", "max")])
    known = pd.Index(counted.column("code").to_numpy())
    counts = np.zeros((2, len(known) + 1))
    counts[0, :-1], counts[1, :-1] = counted.column("blocked_max").to_numpy(), counted.column("allowed_max").to_numpy()
    found = [likelihood_difference(urls, known, counts, totals) for urls in _slices(rows.column("url").to_pylist())]
    return rows.select(["page_id", "url", "known"]).append_column("difference", pa.array(np.concatenate([np.zeros(0), *found])))


def with_difference(pages: DataFrame) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``known``) with ``difference``, from all known URLs.

    ``known`` tells whether a URL is allowed, or is NULL. A fifth of the known URLs, by hash, is
    not counted. The counts are exact and stay in a table, which each block of URLs is joined to
    by its distinct sequences, so no task holds more than its block needs. Without both kinds of
    known URLs every difference is 0.
    """
    ship_package(pages.sparkSession)
    ensure_checkpoint_dir(pages.sparkSession)
    pages = pages.mapInArrow(_number_blocks, "page_id long, url string, known boolean, block long").checkpoint()
    learned = pages.where(F.col("url").isNotNull() & F.col("known").isNotNull() & ~kept_out()).select("url", F.col("known").alias("allowed"))
    counts = learned.mapInArrow(_count, "code long, blocked long, allowed long").groupBy("code").agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed")).checkpoint()
    totals = np.array(counts.agg(F.sum("blocked"), F.sum("allowed")).first(), float) / (ORDER + 1)
    if not (totals > 0).all():
        return pages.select("page_id", "url", "known", F.lit(0.0).alias("difference"))
    asked = pages.select("block", "url").mapInArrow(_asked, "block long, code long").join(counts, "code")
    score = lambda rows, counted: _score_block(rows, counted, totals)
    return pages.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(score, "page_id long, url string, known boolean, difference double").checkpoint()


def kept_out() -> Column:
    """Whether a URL belongs to the fifth that sets the margin."""
    return F.pmod(F.xxhash64("url"), F.lit(5)) == 0


def best_margin(judged: DataFrame) -> float:
    """The difference that tells known URLs apart with the least mean error over the two kinds."""
    step = F.floor(F.col("difference") * 200).cast("int")
    seen = judged.where(F.col("url").isNotNull() & F.col("known").isNotNull() & kept_out()).groupBy("known", step.alias("step")).agg(F.count("*").alias("urls")).toPandas()
    table = seen.pivot_table(index="step", columns="known", values="urls", fill_value=0).sort_index()
    if table.shape[1] < 2:
        return 0.0
    wrong = (table[True].cumsum().shift(fill_value=0) / table[True].sum() + table[False][::-1].cumsum()[::-1] / table[False].sum()).to_numpy()
    wrong = np.append(wrong, 1.0)
    best = np.flatnonzero(wrong == wrong.min())
    edges = np.append(table.index.to_numpy(), table.index[-1] + 1)
    return float((edges[best[0]] + (edges[best[0] - 1] + 1 if best[0] else edges[best[0]])) / 400)


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Verdict on every row of ``pages`` (``page_id``, ``url``).

    Where a rule fits, it decides. Elsewhere the models do, after learning from all URLs with a
    fitting rule; where these are all of one kind or missing, every other URL is allowed. A
    NULL URL, or one without ``://``, has no host and path and so never fits a rule.
    """
    judged = pages.select("page_id", "url").withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruled = F.when(F.col("rule") == rule, verdict).otherwise(ruled)
    known = F.when(F.col("rule").isNotNull(), ruled == "allow")
    scored = with_difference(judged.select("page_id", "url", known.alias("known")))
    learned = F.when(F.col("difference") >= best_margin(scored), "allow").otherwise("block")
    scored = scored.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    scored = scored.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.when(F.col("known"), "allow").when(~F.col("known"), "block").otherwise(learned)
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "difference")


def page_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URLs of all pages."""
    return judge_urls(read_table(spark, data_dir, "pages"))
