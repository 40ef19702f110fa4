"""Exact deduplication before a similarity search, and mapping of its results back to duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, struct, zeroifnull

from fleetlake.operators.components import connected_components
from fleetlake.sources.scratch import materialize


def deduplicate_by_id(items_df: DataFrame) -> DataFrame:
    """Keep the row with the smallest `digest` for each non-null `id`."""
    item = struct("digest", *items_df.drop("id", "digest").columns)
    valid_df = items_df.where(col("id").isNotNull())
    return valid_df.groupBy("id").agg(F.min(item).alias("item")).select("id", "item.*")


def deduplicate_by_digest(items_df: DataFrame) -> DataFrame:
    """Materialize one row per `digest`: lowest id (`node`), count (`copies`) and other columns.

    Items with a null digest cannot match anything and are dropped.
    """
    first_aggs = [
        first(name).alias(name) for name in items_df.drop("id", "digest").columns
    ]
    canonical_df = (
        items_df.where(col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("id").alias("node"), count("*").alias("copies"), *first_aggs)
    )
    return materialize(canonical_df, "originals")


def assign_duplicate_clusters(
    items_df: DataFrame, canonical_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Return each item's `id`, `n_links`, `class_id` and `kept` from links between canonical rows.

    `links_df` comes from `tiles.link_in_tiles`. An item is also linked to each exact duplicate.
    `class_id` is the lowest id in the connected component, and that item is marked as `kept`.
    """
    links_df = materialize(links_df, "links")
    components_df = connected_components(links_df.select("node", "root").toDF("a", "b"))
    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    clusters_df = canonical_df.join(
        link_counts_df.join(components_df, "node"), "node", "left"
    )
    class_id = coalesce("component", "node", "id")
    return items_df.join(clusters_df, "digest", "left").select(
        "id",
        (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
        class_id.alias("class_id"),
        (class_id == col("id")).alias("kept"),
    )
