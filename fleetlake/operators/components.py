"""Connected components by iterative graph contraction.

Each iteration merges every node into the lowest-ranked of itself and its neighbours. Ranking by a
reseeded hash shrinks the graph by a constant factor regardless of topology, so long chains take a
logarithmic number of progressively cheaper iterations (Boegeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020). The first iteration ranks by node ID, which immediately
resolves every clique and every star centred on its minimum node.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from fleetlake.operators.joins import join_skewed_aggregate
from fleetlake.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the edge list (`a`, `b`) with its component's minimum node and size.

    Returns `node`, `component` and `component_size`. An isolated node is included only if it has
    a self-loop.
    """
    leader_maps = []
    while not leader_maps or not edges.isEmpty():
        leader_maps.append(
            materialize(_choose_leaders(edges, seed=len(leader_maps)), "leaders")
        )
        edges = materialize(_contract_edges(edges, leader_maps[-1]), "edges")
    labels = leader_maps.pop()
    for leader_map in reversed(leader_maps):
        final_labels = labels.toDF("leader", "final")
        labels = leader_map.join(final_labels, "leader", "left").select(
            "node", coalesce("final", "leader").alias("leader")
        )
    if leader_maps:
        labels = materialize(labels, "components")
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return join_skewed_aggregate(labels, components, "leader").drop("leader")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    a, b = col("a"), col("b")

    def rank(node: Column) -> Column:
        return xxhash64(lit(seed), node) if seed else node

    candidates = edges.select(
        explode(array(a, b)).alias("node"),
        when(rank(a) <= rank(b), a).otherwise(b).alias("offer"),
    )
    return candidates.groupBy("node").agg(
        min_by("offer", rank(col("offer"))).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    relabelled = edges.join(leaders.toDF("a", "new_a"), "a").join(
        leaders.toDF("b", "new_b"), "b"
    )
    return (
        relabelled.where(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
