"""Tests for near-duplicate embedding detection: brute-force parity and recall at the threshold."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from fleetlake.llm.embeddings import (
    SKETCH_BITS,
    TABLES_PER_PASS,
    SignTables,
    cluster_embeddings,
)
from tests.builders import table, collect_sorted_tuples
from tests.llm.samples import brute_force_components


def make_embeddings_df(spark, rows):
    vectors_df = table(spark, "vec_id long, embedding array<double>", rows)
    return vectors_df.withColumns(
        dict.fromkeys(["id", "node", "kept", "digest"], lit("clash"))
    )


def normalize_vector(vector: list | None) -> np.ndarray | None:
    if not vector or None in vector or not 0 < math.hypot(*vector) < math.inf:
        return None
    return np.array(vector) / math.hypot(*vector)


def close(a: np.ndarray | None, b: np.ndarray | None) -> bool:
    return a is not None and b is not None and len(a) == len(b) and a @ b >= 0.9


def test_components_and_link_counts_match_brute_force(spark):
    rng = np.random.default_rng(1)
    center = rng.normal(size=16)
    plane = np.linalg.qr(rng.normal(size=(16, 2)))[0]
    dense_cluster = center + rng.normal(scale=0.3, size=(150, 16))
    chain = [
        plane @ [math.cos(angle), math.sin(angle)] for angle in np.arange(12) * 0.4
    ]
    vectors = [
        v.tolist()
        for v in [*dense_cluster, *chain, *rng.normal(size=(100, 16)), *[center] * 20]
    ]
    vectors += [[1e200, 1e200], [1e-200, 1e-200], [1.0, 1.0], [1.0, 1.0, 0.0]]
    vectors += [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    vectors_by_id = dict(zip(rng.permutation(len(vectors)).tolist(), vectors))

    rows = [
        *vectors_by_id.items(),
        *list(vectors_by_id.items())[:5],
        (None, vectors[0]),
    ]
    clusters_df = cluster_embeddings(
        make_embeddings_df(spark, rows), recall=1 - 1e-7, block_vectors=40
    )
    unit_vectors = {
        vec_id: normalize_vector(vector) for vec_id, vector in vectors_by_id.items()
    }
    assert collect_sorted_tuples(clusters_df) == brute_force_components(
        unit_vectors, close
    )


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng, rows = np.random.default_rng(2), []
    for pair_id in range(1000):
        cosine = 0.9 + (1e-9 if pair_id < 800 else -1e-9)
        a, b = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        neighbor = cosine * a + math.sqrt(1 - cosine**2) * b
        rows += [(2 * pair_id, a.tolist()), (2 * pair_id + 1, neighbor.tolist())]
    duplicates = collect_sorted_tuples(
        cluster_embeddings(make_embeddings_df(spark, rows)).where("NOT kept")
    )
    assert len(duplicates) >= 0.99 * 800
    assert all(
        vec_id < 1600 and rest == [1, vec_id - 1, False] for vec_id, *rest in duplicates
    )


@pytest.mark.parametrize("vectors", [0, 10**4, 10**7, 10**10])
def test_lsh_plan_meets_recall_and_bucket_size_targets(vectors):
    tables = SignTables.plan(vectors, threshold=0.9, recall=0.999, seed=0)
    collision_probability = (1 - math.acos(0.9) / math.pi) ** tables.bits
    assert 1 - (1 - collision_probability) ** tables.count >= 0.999
    assert vectors / 2**tables.bits <= 256


@pytest.mark.parametrize("vectors", [0, 10**5, 10**10])
def test_passes_are_bounded_and_share_only_sketch_hyperplanes(vectors):
    tables = SignTables.plan(vectors, threshold=0.9, recall=0.999, seed=0)
    assert max(map(len, tables.passes())) <= TABLES_PER_PASS
    hyperplanes = np.hstack(
        [tables.planes(8, table_ids) for table_ids in tables.passes()]
    )
    assert (
        np.unique(hyperplanes, axis=1).shape[1]
        == SKETCH_BITS + tables.count * tables.bits
    )
