"""Length batches against a plain walk, and the padding and dealing built on them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.batching import length_batches
from quarry.plans import batches as B


def plain_batches(sizes, max_tokens, max_rows=None, multiple=1):
    """Walk all sizes in order, as one would on a single machine."""
    batches, batch = [], []
    for size in sizes:
        while batch and (len(batch) == max_rows or (len(batch) + 1) * max([*batch, size]) > max_tokens):
            keep = len(batch) // multiple * multiple or len(batch)
            batches.append(batch[:keep])
            batch = batch[keep:]
        batch.append(size)
    return batches + [batch] if batch else batches


def spread_batches(spark, sizes, **options):
    rows = spark.createDataFrame(list(enumerate(sizes)), "place bigint, size bigint")
    found = {}
    for r in length_batches(rows, **options).orderBy("place").collect():
        found.setdefault(r.batch_no, []).append(r.size)
    assert list(found) == list(range(1, len(found) + 1))
    return list(found.values())


def test_examples(spark):
    assert spread_batches(spark, [2, 2, 3, 5], max_tokens=9) == [[2, 2, 3], [5]]
    assert spread_batches(spark, [2, 2, 3, 5], max_tokens=9, multiple=2) == [[2, 2], [3], [5]]
    assert spread_batches(spark, [], max_tokens=9) == []


@pytest.mark.parametrize("chunk_rows", [None, 40])
@pytest.mark.parametrize("max_tokens, max_rows, multiple", [(40, None, 1), (40, None, 4), (30, 7, 3), (12, 2, 5)])
def test_batches_equal_a_plain_walk(spark, chunk_rows, max_tokens, max_rows, multiple):
    r = random.Random(max_tokens + multiple)
    sizes = sorted(r.choice([1, 2, 3, 5, 8, 50]) for _ in range(60)) + [r.randint(1, 15) for _ in range(400)]
    found = spread_batches(spark, sizes, max_tokens=max_tokens, max_rows=max_rows, multiple=multiple, chunk_rows=chunk_rows)
    assert found == plain_batches(sizes, max_tokens, max_rows, multiple)


def test_job_batches_all_pairs_in_order(spark, sf001):
    from quarry.plans.corpus import pair_length_filter_job

    pairs = pair_length_filter_job(spark, sf001).join(B.length_batches_job(spark, sf001), ["conv_id", "pair_no"]).orderBy("order").collect()
    numbers = [n for n, batch in enumerate(plain_batches([max(r.src_len, r.tgt_len) for r in pairs], 4096), 1) for _ in batch]
    assert [r.batch_no for r in pairs] == numbers and len(pairs) == pair_length_filter_job(spark, sf001).count()


def test_padding_follows_each_batch(spark):
    rows = [(1, 1, 1, [5, 6, 2], [7, 2]), (1, 2, 1, [2], [8, 9, 4, 2]), (2, 1, 2, [2], [2])]
    pairs = spark.createDataFrame(rows, "conv_id bigint, pair_no int, batch_no int, source array<int>, target array<int>")
    found = {(r.conv_id, r.pair_no): r for r in B.pad_pairs(pairs).collect()}
    assert tuple(found[1, 2])[3:] == ([1, 1, 2], 1, [8, 9, 4, 2], [2, 8, 9, 4], 6)
    assert tuple(found[1, 1])[3:] == ([5, 6, 2], 3, [7, 2, 1, 1], [2, 7, 1, 1], 6)
    assert tuple(found[2, 1])[3:] == ([2], 1, [2], [2], 1)
    wide = {(r.conv_id, r.pair_no): (r.source, r.target) for r in B.pad_pairs(pairs, multiple=4, left_source=False).collect()}
    assert wide[1, 1] == ([5, 6, 2, 1], [7, 2, 1, 1]) and wide[2, 1] == ([2, 1, 1, 1], [2, 1, 1, 1])


def test_padding_moves_to_the_other_side(spark):
    rows = spark.createDataFrame([(1, 1, [1, 1, 5, 2]), (1, 2, [1, 1]), (1, 3, [5, 2])], "conv_id bigint, pair_no int, source array<int>")
    found = {r.pair_no: tuple(r)[2:] for r in B.repad(rows, "source").collect()}
    assert found == {1: ([5, 2], [5, 2, 1, 1], [1, 1, 0, 0], [2, 3, 1, 1]), 2: ([], [1, 1], [0, 0], [1, 1]), 3: ([5, 2], [5, 2], [1, 1], [2, 3])}
    left = B.repad(rows.withColumn("source", F.reverse("source")), "source", left=True).where("pair_no = 1").first()
    assert tuple(left)[2:] == ([2, 5], [1, 1, 2, 5], [0, 0, 1, 1], [1, 1, 2, 3])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_padded_ids_spell_the_texts(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = B.pad_batches_job(spark, data, max_tokens=500).collect()
    assert len(rows) == B.length_batches_job(spark, data, max_tokens=500).count()
    for r in rows:
        assert len(r.target) == len(r.prev_output) and r.source[-1] == 2 and r.prev_output[0] == 2
        assert r.source[: len(r.source) - r.src_length] == [1] * (len(r.source) - r.src_length)
    for r in B.repad_sequences_job(spark, data).collect():
        assert len(r.right_padded) == len(r.mask) == len(r.positions) and sum(r.mask) == len(r.stripped)


def test_shards_hold_every_batch_once_and_resume(spark):
    batches = spark.range(1, 23).select(F.col("id").cast("int").alias("batch_no"))
    deal = lambda **options: sorted(map(tuple, B.deal_to_shards(batches, **options).collect()), key=str)
    first = deal()
    assert sorted(b for _, _, b in first if b) == list(range(1, 23)) and [b for _, _, b in first].count(None) == 2
    assert {(s, t) for s, t, _ in first} == {(s, t) for s in range(4) for t in range(6)}
    assert deal() == first and deal(seed=0, epoch=2) == first and deal(epoch=2) != first
    assert deal(start_slot=4) == [r for r in first if r[1] >= 4]
    assert B.deal_to_shards(batches.limit(0)).count() == 0
