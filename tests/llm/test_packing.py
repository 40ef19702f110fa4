"""Tests for length bucketing (checked against exhaustive search) and batch packing."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from fleetlake.llm.packing import (
    find_optimal_bucket_bounds,
    pack_batches,
    build_padded_batches,
)
from fleetlake.session import preferring
from tests.builders import table, collect_sorted_tuples


def padded_size(histogram: dict[int, int], bounds) -> int:
    return sum(
        n * min(b for b in bounds if b >= length) for length, n in histogram.items()
    )


@pytest.mark.parametrize("n_buckets", [1, 2, 3, 5, 20])
def test_bucket_bounds_minimize_padding(n_buckets):
    rng = random.Random(n_buckets)
    for _ in range(60):
        lengths = sorted(rng.sample(range(1, 40), rng.randrange(1, 11)))
        histogram = {length: rng.choice([1, 1, 2, 7, 10**12]) for length in lengths}
        candidate_bounds = combinations(lengths[:-1], min(n_buckets, len(lengths)) - 1)
        min_size = min(
            padded_size(histogram, [*bounds, lengths[-1]])
            for bounds in candidate_bounds
        )
        actual = find_optimal_bucket_bounds(histogram, n_buckets)
        assert len(actual) <= n_buckets and padded_size(histogram, actual) == min_size


def test_every_token_is_packed_once_in_full_batches(spark):
    rng = random.Random(1)
    rows = [(n, rng.choice([7, rng.randrange(1, 90)])) for n in range(900)]
    rows += [
        rows[0],
        rows[0],
        (None, 5),
        (None, 6),
        (900, 10_000),
        (901, 0),
        (902, None),
    ]
    lengths_df = table(spark, "doc_id long, n_tokens long", rows).withColumn(
        "length", lit("clash")
    )
    options = {"max_length": 64, "n_buckets": 4, "token_budget": 200}
    with preferring(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        packed_df = pack_batches(lengths_df, **options)
    packed_rows = packed_df.collect()

    token_counts = Counter(
        (row.doc_id, row.start + k) for row in packed_rows for k in range(row.length)
    )
    assert token_counts == Counter(
        (doc_id, k) for doc_id, n_tokens in rows for k in range(n_tokens or 0)
    )
    histogram = Counter(row.length for row in packed_rows)
    min_padded_size = padded_size(histogram, find_optimal_bucket_bounds(histogram, 4))
    assert sum(row.padded_length for row in packed_rows) == min_padded_size
    assert all(row.length <= row.padded_length for row in packed_rows)

    batches = defaultdict(list)
    for row in packed_rows:
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    free_slots = [
        (width, 200 // width - len(slots)) for (_, width), slots in batches.items()
    ]
    assert min(n_free for _, n_free in free_slots) == 0
    assert max(Counter(width for width, n_free in free_slots if n_free).values()) == 1
    assert collect_sorted_tuples(
        pack_batches(lengths_df.repartition(3), **options)
    ) == collect_sorted_tuples(packed_df)


def test_heavily_duplicated_rows_get_unique_copy_numbers_and_slots(spark):
    n_copies = 250_001
    packed_df = pack_batches(
        spark.range(n_copies).selectExpr("7 AS doc_id", "3 AS n_tokens")
    )
    distinct_copies = count_distinct("copy")
    distinct_slots = count_distinct("batch_id", "slot")
    assert set(
        packed_df.agg(
            count("*"), distinct_copies, distinct_slots, F.max("copy") + 1
        ).first()
    ) == {n_copies}


def test_rejects_max_length_above_token_budget(spark):
    with pytest.raises(ValueError, match="budget"):
        pack_batches(
            table(spark, "doc_id long, n_tokens long", []), 100, token_budget=99
        )


def test_batches_contain_every_token_once_and_are_right_padded(spark):
    rng = random.Random(3)
    sizes = [*range(40), 1000]
    rows = [
        (doc_id, [rng.randrange(1, 500) for _ in range(size)])
        for doc_id, size in enumerate(sizes)
    ]
    rows += [
        rows[7],
        rows[7],
        (7, [9] * 7),
        (7, [8] * 20),
        (None, [1, 2]),
        (None, [3]),
        (50, None),
    ]
    tokens_df = table(spark, "doc_id long, ids array<int>", rows).selectExpr(
        "*", "'x' AS length"
    )
    limits = {"max_length": 16, "n_buckets": 3, "token_budget": 64}

    actual = []
    for batch in build_padded_batches(tokens_df, pad_id=0, **limits).collect():
        assert len(batch.input_ids) * batch.padded_length <= 64
        for ids, (doc_id, start, length) in zip(
            batch.input_ids, batch.sequences, strict=True
        ):
            assert ids[length:] == [0] * (batch.padded_length - length)
            actual.append((doc_id, start, ids[:length]))
    expected = [
        (doc_id, n, ids[n : n + 16])
        for doc_id, ids in rows
        for n in range(0, len(ids or ()), 16)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert build_padded_batches(tokens_df.limit(0), pad_id=0, **limits).isEmpty()
