"""Pairwise comparison within groups, using bounded tiles to avoid materializing pairs as rows.

An oversized group is split into blocks, and each pair of blocks forms a tile processed by one task.
A task emits only each member's link count and the smallest node in its connected component.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fleetlake.operators.joins import join_skewed_aggregate
from fleetlake.sources.scratch import materialize

_TILE_KEY = ["group", "tile_row", "tile_column"]


@dataclass(frozen=True)
class Tile:
    """A batch of `members` in which those indexed by `rows` are compared with those in `columns`.

    `open` is a boolean mask with one cell per pair, false if the pair is handled by another cell.
    """

    members: pa.RecordBatch
    rows: np.ndarray
    columns: np.ndarray
    open: np.ndarray


# Returns a boolean matrix indicating which member pairs in a tile are linked.
TileComparator = Callable[[Tile], np.ndarray]


def consolidate_buckets(buckets: DataFrame, min_shared: int = 1) -> DataFrame:
    """Merge overlapping buckets (`node`, `weight`, `bucket`) into groups for `partition_into_tiles`.

    Near-duplicates share most of their buckets and should not be shuffled to every one. Instead,
    each node gets a primary group (`home`), the minimum hash of any node in its buckets. It is
    replicated as a `guest` only to the lower-numbered primary groups of nodes it shares a bucket
    with. Any two nodes in a bucket are then compared exactly once, in the lower of their primary
    groups. Nodes with fewer than `min_shared` shared buckets are dropped.
    """
    shared_buckets = (
        buckets.groupBy("bucket")
        .agg(F.min(xxhash64("node")).alias("least"), count("*").alias("nodes"))
        .where(col("nodes") > 1)
    )
    by_node = Window.partitionBy("node")
    assignments = (
        join_skewed_aggregate(buckets, shared_buckets, "bucket")
        .withColumns(
            {"home": F.min("least").over(by_node), "shared": count("*").over(by_node)}
        )
        .where(col("shared") >= min_shared)
    )
    assignments = materialize(
        assignments.select("node", "weight", "bucket", "home"), "homes"
    )
    bucket_groups = assignments.select("bucket", col("home").alias("group")).distinct()
    members = (
        join_skewed_aggregate(assignments, bucket_groups, "bucket")
        .where(col("group") <= col("home"))
        .select("group", "node", "weight", (col("group") < col("home")).alias("guest"))
    )
    return materialize(members.distinct(), "groups")


def partition_into_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Replicate each member (`group`, `node`, `weight`, `guest`) to every tile that needs it.

    Each pair in a group belongs to exactly one tile, except pairs of `guest` members, which are
    skipped. A tile's total weight is at most about twice `block_weight`. `members` is read twice.
    """
    is_guest = col("guest")
    block = col("block")
    other_block = col("other")

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight")).otherwise(0)) / block_weight)

    group_sizes = members.groupBy("group").agg(
        count_blocks(~is_guest).alias("host_blocks"),
        count_blocks(is_guest).alias("guest_blocks"),
        (F.sum("weight") > block_weight).alias("crowded"),
    )
    oversized_groups = materialize(group_sizes.where("crowded"), "crowded")

    host_blocks = coalesce("host_blocks", lit(1))
    guest_blocks = coalesce("guest_blocks", lit(0))
    salt = xxhash64("node", "group")
    guest_block_id = when(
        is_guest & (guest_blocks > 0), host_blocks + pmod(salt, guest_blocks)
    )
    n_paired_blocks = when(is_guest, host_blocks).otherwise(host_blocks + guest_blocks)
    return (
        members.join(oversized_groups, "group", "left")
        .withColumn("block", guest_block_id.otherwise(pmod(salt, host_blocks)))
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .select(
            *members.drop("weight", "guest").columns,
            least(block, other_block).alias("tile_row"),
            greatest(block, other_block).alias("tile_column"),
            (~is_guest & (block <= other_block)).alias("in_rows"),
            (block >= other_block).alias("in_columns"),
        )
    )


def link_in_tiles(tiles: DataFrame, compare: TileComparator) -> DataFrame:
    """Compare pairs within each tile and return `node`, `root` and `links` for its linked members.

    `root` is the smallest node in the member's connected component within the tile, and `links` is
    the sum of `copies` over its neighbors in that tile.
    """

    def summarize_tile(table: pa.Table) -> pa.Table:
        (members,) = table.sort_by("node").combine_chunks().to_batches()
        in_rows = np.asarray(members["in_rows"])
        rows = np.flatnonzero(in_rows)
        columns = np.flatnonzero(members["in_columns"])
        tile = Tile(
            members, rows, columns, ~in_rows[columns] | (rows[:, None] < columns)
        )
        row, column = np.nonzero(tile.open & compare(tile))
        src, dst = rows[row], columns[column]

        nodes = members["node"].to_numpy()
        copies = members["copies"].to_numpy()
        links = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
            dst, copies[src], len(nodes)
        )
        roots = nodes[_find_component_roots(src, dst, len(nodes))]
        summary = pa.table(
            {"node": nodes, "root": roots, "links": links.astype(np.int64)}
        )
        return summary.filter(links > 0)

    # Tiles are small but CPU-heavy, so fix the partition count to stop AQE coalescing by size.
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_tile = tiles.repartition(n_partitions, *_TILE_KEY).groupBy(*_TILE_KEY)
    return by_tile.applyInArrow(summarize_tile, "node long, root long, links long")


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root
