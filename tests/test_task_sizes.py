"""Tests that partition counts scale with input size and that jobs avoid unnecessary shuffles."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from fleetlake.operators.movement import sessionize_trips
from fleetlake.operators.state import get_states_as_of
from fleetlake.plans.bronze import load_deliveries
from fleetlake.plans.erasure import erase_vehicles
from fleetlake.plans.silver import store_distinct_messages
from fleetlake.session import preferring
from fleetlake.sources.layer import Layer
from tests.builders import (
    T0,
    make_arrow_table,
    list_data_files,
    make_deliveries_df,
    message,
    silver_rows,
    table,
    collect_sorted_tuples,
)
from tests.compare import get_physical_plan


def test_trip_sessionization_partitions_scale_with_input_size(spark):
    def count_partitions(scale_factor: int) -> int:
        ids_df = spark.range(
            scale_factor * spark.sparkContext.defaultParallelism * 2**20
        )
        positions_df = ids_df.where("id % 10000 = 0").selectExpr(
            "'V' AS vin",
            "id AS timestamp",
            "9 AS velocity",
            "1D AS latitude",
            "1D AS longitude",
        )
        trips_rdd = sessionize_trips(positions_df).select("messages").rdd
        assert [trip.messages for trip in trips_rdd.collect()] == [positions_df.count()]
        return trips_rdd.getNumPartitions()

    assert count_partitions(2) == 2 * count_partitions(1)


@pytest.mark.parametrize(
    ("broadcast_limit", "shuffled"), [("10m", False), ("-1", True)]
)
def test_erasure_skips_message_hashing_and_shuffles_only_without_broadcast(
    spark, lake, monkeypatch, broadcast_limit, shuffled
):
    plans, original_rewrite = [], Layer.rewrite

    def spy_rewrite(layer: Layer, partitions, df) -> None:
        plans.append(get_physical_plan(df))
        original_rewrite(layer, partitions, df)

    monkeypatch.setattr(Layer, "rewrite", spy_rewrite)
    load_deliveries(
        lake,
        make_deliveries_df(
            spark, *map(message, ["GONE", " gone", "A", "A", "B", None])
        ),
    )
    with preferring(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        erase_vehicles(lake, table(spark, "vin string", [("Gone",)]))
    (plan,) = plans
    assert "sha2" not in plan and ("Exchange hashpartitioning" in plan) == shuffled
    assert collect_sorted_tuples(lake.bronze.read(), "vin") == [
        (None,),
        ("A",),
        ("A",),
        ("B",),
    ]
    assert len(list_data_files(lake.bronze.path)) == 1


def test_as_of_lookups_avoid_partition_skew_for_high_volume_vin(spark):
    def get_vin_shuffle_record_counts(node) -> list[int]:
        children = [node.children().apply(n) for n in range(node.children().size())]
        counts = [
            count
            for child in children
            for count in get_vin_shuffle_record_counts(child)
        ]
        if re.match(r"Exchange hashpartitioning\(vin#\d+, \d+\)", node.simpleString(9)):
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        return counts

    messages = [
        message("V", T0 + n * 10_000, wipersState=n == 5 or None) for n in range(1000)
    ]
    lookup_rows = [(1, "V", T0 - 1), (2, "V", T0 + 49_999), (3, "V", T0 + 9_000_001)]
    lookups_df = table(spark, "lookup_id long, vin string, as_of_ms long", lookup_rows)
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with preferring(spark, shuffle_join_conf):
        states_df = get_states_as_of(lookups_df, silver_rows(spark, *messages))
        assert sorted(map(tuple, states_df.collect())) == [
            (1, None, None, None),
            (2, T0 + 40_000, "LOCKED", None),
            (3, T0 + 9_000_000, "LOCKED", True),
        ]
    assert (
        max(
            get_vin_shuffle_record_counts(
                states_df._jdf.queryExecution().executedPlan()
            )
        )
        < 10
    )


def test_deduplication_partitions_scale_with_input_size(spark, lake, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("copies")
    num_files = 3 * spark.sparkContext.defaultParallelism
    for file_index in range(num_files):
        pq.write_table(
            make_arrow_table("vehicle_messages", [message()]),
            input_dir / f"{file_index}.parquet",
        )
    observation = Observation()
    input_df = spark.read.parquet(str(input_dir)).withColumn(
        "task", spark_partition_id()
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            "fleetlake.sources.parquet.scanned_bytes", lambda _: num_files * 8 * 2**20
        )
        deduplicated_df = store_distinct_messages(
            lake, input_df.observe(observation, F.max("task").alias("last"))
        )
    assert collect_sorted_tuples(deduplicated_df, "vin", "copies") == [
        ("V1", num_files)
    ]
    assert observation.get["last"] == num_files - 1
