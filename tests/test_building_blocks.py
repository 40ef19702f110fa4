"""Tests for skew-resistant operators against brute force, using tiny blocks to cover boundaries."""

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, least, lit, spark_partition_id

from fleetlake.operators.components import connected_components
from fleetlake.operators.joins import join_skewed_aggregate, repeat_rows
from fleetlake.operators.nearest import NearestNeighbourJoin
from fleetlake.operators.quantiles import exact_quantiles
from fleetlake.operators.ranking import number_rows, top_k
from fleetlake.operators.timeline import Path, Timeline
from fleetlake.session import preferring
from tests.builders import table, collect_sorted_tuples
from tests.compare import get_physical_plan


@pytest.fixture(scope="module")
def histories() -> dict[str, list[tuple[int, int | None]]]:
    """Return time-ordered (time, value) pairs for a dense, a sparse and a single-row key."""
    rng = random.Random(1)

    def generate_history(size: int) -> list[tuple[int, int | None]]:
        times = sorted(rng.sample(range(-150, 150), size))
        return [(time, rng.choice([1, 1, 1, 4, None])) for time in times]

    return {
        "dense": generate_history(200),
        "sparse": generate_history(25),
        "single": generate_history(1),
    }


@pytest.fixture(scope="module")
def history_rows(spark, histories):
    rows = [(key, *entry) for key, history in histories.items() for entry in history]
    return table(spark, "vin string, timestamp long, value long", reversed(rows))


@pytest.fixture
def many_slices(spark):
    with preferring(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(
    params=[{"block": 1}, {"block": 10}, {"block": 1000}, {"sliced": True}], ids=str
)
def timeline(request, many_slices) -> Timeline:
    return Timeline(**request.param)


def test_running_totals(timeline, histories, history_rows):
    totals_df = timeline.running(
        history_rows, F.sum, {"total": coalesce("value", lit(0))}
    )
    assert collect_sorted_tuples(totals_df, "vin", "timestamp", "total") == sorted(
        (key, row_time, sum(value or 0 for time, value in history if time <= row_time))
        for key, history in histories.items()
        for row_time, _ in history
    )


def test_trailing_sums(timeline, histories, history_rows):
    sums_df = timeline.trailing_sums(history_rows, 6, {"total": col("value")})
    assert collect_sorted_tuples(sums_df, "vin", "timestamp", "total") == sorted(
        (
            key,
            row_time,
            sum(
                value or 0 for time, value in history if row_time - 6 <= time < row_time
            ),
        )
        for key, history in histories.items()
        for row_time, _ in history
    )


def test_steps(timeline, histories, history_rows):
    steps_df = timeline.steps(history_rows, col("timestamp"), lambda a, b: b - a > 1)
    assert collect_sorted_tuples(steps_df) == sorted(
        (key, a, b)
        for key, history in histories.items()
        for (a, _), (b, _) in itertools.pairwise(history)
        if b - a > 1
    )


@pytest.mark.parametrize(
    ("labelled", "max_gap"), [(True, None), (False, 2), (True, 25)]
)
def test_runs(timeline, histories, history_rows, labelled, max_gap):
    expected = []
    for key, history in histories.items():
        runs = [[history[0]]]
        for (prev_time, prev_value), (time, value) in itertools.pairwise(history):
            if (labelled and value != prev_value) or time - prev_time > (
                max_gap or math.inf
            ):
                runs.append([])
            runs[-1].append((time, value))
        for run, next_run in itertools.zip_longest(runs, runs[1:]):
            points = [value for _, value in run if value is not None]
            length = sum(abs(a - b) for a, b in itertools.pairwise(points))
            next_start = next_run and next_run[0][0]
            expected.append((key, run[0][0], run[-1][0], next_start, len(run), length))

    runs_df = timeline.runs(
        history_rows,
        {"rows": (F.sum, lit(1))},
        label=col("value") if labelled else None,
        max_gap=max_gap,
        path=Path("length", col("value"), lambda a, b: F.abs(a - b)),
    )
    assert collect_sorted_tuples(runs_df.drop("label")) == sorted(expected)


def test_run_with_identical_timestamps_is_merged_across_partitions(spark, many_slices):
    same_timestamp_df = spark.range(5000).selectExpr(
        "'V' AS vin", "id AS place", "7 AS timestamp"
    )
    sliced_timeline = Timeline(tiebreak=("place",), sliced=True)
    path = Path("length", col("place"), lambda a, b: F.abs(a - b))
    runs_df = sliced_timeline.runs(
        same_timestamp_df, {"rows": (F.sum, lit(1))}, max_gap=5, path=path
    )
    assert collect_sorted_tuples(runs_df.drop("label")) == [
        ("V", 7, 7, None, 5000, 4999)
    ]


@pytest.mark.parametrize("method", ["linear", "inverted_cdf"])
def test_quantiles_match_numpy_across_many_buckets(spark, method):
    rng = random.Random(2)
    groups = {
        None: [rng.randrange(-(10**7), 10**7) for _ in range(501)],
        "mostly one value": [7] * 300 + [rng.randrange(10**6) for _ in range(23)],
        "two": [-(2**40), 2**40],
        "one": [5],
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = table(spark, "key string, value long", [*pairs, ("one", None), ("none", None)])
    quantiles = {"least": 0, "median": 0.5, "p95": 0.95, "greatest": 1}
    result_df = exact_quantiles(
        df, "value", quantiles, ["key"], interpolate=method == "linear"
    )
    assert {key: stats for key, *stats in result_df.collect()} == {
        key: pytest.approx(
            [len(values), *np.quantile(values, [*quantiles.values()], method=method)]
        )
        for key, values in groups.items()
    }


def test_interpolated_quantile_has_no_floating_point_error(spark):
    df = table(spark, "value long", [(10,), (20,), (30,), (40,)])
    assert collect_sorted_tuples(exact_quantiles(df, "value", {"p95": 0.95})) == [
        (4, 38.5)
    ]


def test_rows_are_numbered_across_partitions(spark, many_slices):
    rng = random.Random(3)
    rows = [
        (rng.choice([None, 1, 1, 1, 1, 2]), value)
        for value in rng.sample(range(5000), 2000)
    ]
    numbered_df = number_rows(table(spark, "g int, v int", rows), ["g"], [desc("v")])
    counters = defaultdict(lambda: itertools.count(1))
    expected = {
        (g, v, next(counters[g])) for g, v in sorted(rows, key=lambda row: -row[1])
    }
    assert set(collect_sorted_tuples(numbered_df)) == expected


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("g", col("id") % 2)
    assert "row_number(), 3, Partial" in get_physical_plan(top_k(df, ["g"], ["id"], 3))


def test_skewed_key_is_split_when_aggregate_is_too_large_to_broadcast(spark):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", least("id", lit(20_000))
    )
    joined_df = join_skewed_aggregate(df, df.groupBy("key").count(), "key")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with preferring(spark, skew_join_conf):
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_repeat_rows_distributes_large_counts_across_tasks(spark):
    counts_df = table(
        spark, "key string, copies long", [("hot", 1005), (None, 1), ("even", 10)]
    )
    repeated_df = repeat_rows(counts_df, "copies", chunk=10).withColumn(
        "task", spark_partition_id()
    )
    assert collect_sorted_tuples(repeated_df.groupBy("key").count()) == [
        (None, 1),
        ("even", 10),
        ("hot", 1005),
    ]
    assert repeated_df.where("key = 'hot'").select("task").distinct().count() > 4


def test_connected_components_of_chain_star_pair_and_singleton(spark):
    nodes = random.Random(4).sample(range(1000), 400)
    chain = nodes[:250]
    star = nodes[250:397]
    pair = nodes[397:399]
    singleton = nodes[399:]
    edges = [
        *itertools.pairwise(chain),
        *[(star[0], node) for node in star],
        pair,
        pair,
        singleton * 2,
    ]
    components_df = connected_components(table(spark, "a long, b long", edges))
    assert collect_sorted_tuples(components_df) == sorted(
        (node, min(component), len(component))
        for component in (chain, star, pair, singleton)
        for node in component
    )


def great_circle_km(a: tuple, b: tuple) -> float:
    def to_unit_vector(latitude: float, longitude: float) -> tuple:
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return 2 * 6371 * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)


@pytest.mark.parametrize("small_box", [2, 10_000])
def test_nearest_neighbour_join_handles_pole_antimeridian_and_duplicate_timestamps(
    spark, small_box
):
    rng = random.Random(5)

    def generate_point() -> tuple:
        near_antimeridian = (
            rng.uniform(-0.1, 0.1),
            (rng.uniform(-0.1, 0.1) % 360) - 180,
        )
        near_pole = (90 - rng.uniform(0, 0.08), rng.uniform(-180, 180))
        time = rng.choice(
            [-1, rng.randrange(-8, 8) * 150_000, rng.randrange(-(10**7), 10**7)]
        )
        return rng.choice("aab"), time, *rng.choice([near_antimeridian, near_pole])

    probes = list({generate_point() for _ in range(300)})
    candidates = [
        (*generate_point(), rng.choice(["HOT"] * 20 + list("ABCXYZ")))
        for _ in range(1500)
    ]
    expected = []
    for kind, time, *coords in probes:
        matches = [
            (abs(time - other_time), vin)
            for other_kind, other_time, *other_coords, vin in candidates
            if other_kind == kind
            and abs(time - other_time) <= 300_000
            and great_circle_km(coords, other_coords) <= 5
        ]
        if matches:
            expected.append((kind, time, *coords, *min(matches)))

    schema = "kind string, timestamp long, latitude double, longitude double"
    nearest_df = NearestNeighbourJoin(["kind"], 300_000, 5.0, small_box).search(
        table(spark, schema, probes), table(spark, f"{schema}, vin string", candidates)
    )
    assert 0 < len(expected) < len(probes)
    assert collect_sorted_tuples(nearest_df) == sorted(expected)


def test_copies_are_numbered_across_chunks_and_tasks(spark):
    counts = {"many": 95, "one chunk": 10, None: 1}
    counts_df = table(spark, "key string, copies long", counts.items())
    numbered_df = repeat_rows(counts_df, "copies", chunk=10, number="copy")
    actual = numbered_df.withColumn("task", spark_partition_id()).collect()
    for key, n_copies in counts.items():
        assert sorted(row.copy for row in actual if row.key == key) == list(
            range(n_copies)
        )
    assert len({row.task for row in actual if row.key == "many"}) > 1
