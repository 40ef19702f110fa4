"""Tests that tiles cover each pair in a bucket exactly once and stay small for any bucket size."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql.functions import collect_list, when

from fleetlake.llm.tiles import partition_into_tiles, consolidate_buckets
from tests.builders import table, collect_sorted_tuples


def make_memberships_df(spark, buckets: list):
    rows = [
        (node, 1, bucket_id)
        for bucket_id, nodes in enumerate(buckets)
        for node in nodes
    ]
    return table(spark, "node long, weight long, bucket long", rows)


def test_tiles_are_bounded_and_cover_each_bucket_pair_once(spark):
    rng = random.Random(1)
    buckets = [
        rng.sample(range(600), size) for size in [200, 150, 150, 40, *[1, 2, 3] * 30]
    ]
    tiles_df = partition_into_tiles(
        consolidate_buckets(make_memberships_df(spark, buckets)), block_weight=25
    )
    side_aggs = [
        collect_list(when(tiles_df[side], tiles_df.node))
        for side in ("in_rows", "in_columns")
    ]
    tile_nodes_df = tiles_df.groupBy("group", "tile_row", "tile_column").agg(*side_aggs)

    pair_counts = Counter()
    for *_, row_nodes, column_nodes in tile_nodes_df.collect():
        assert len({*row_nodes, *column_nodes}) <= 3 * 25
        pair_counts.update(
            {frozenset([a, b]) for a in row_nodes for b in column_nodes if a != b}
        )
    assert max(pair_counts.values()) == 1
    assert {
        frozenset(pair) for nodes in buckets for pair in combinations(nodes, 2)
    } <= set(pair_counts)


def test_excludes_nodes_with_too_few_shared_buckets(spark):
    buckets = [[1, 2], [1, 2, 3], [3], [4, 5]]
    assert collect_sorted_tuples(
        consolidate_buckets(make_memberships_df(spark, buckets), min_shared=2), "node"
    ) == [(1,), (2,)]
