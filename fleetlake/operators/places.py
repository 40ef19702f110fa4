"""Geospatial analysis: traffic grids, stop sites and proximity-based suggestions for missing VINs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    floor,
    lit,
    when,
)

from fleetlake.functions.clock import MINUTE_MS
from fleetlake.functions.geo import grid_cell, has_valid_position
from fleetlake.functions.text import is_blank
from fleetlake.operators.cleaning import filter_has_vin, with_trimmed_manufacturer
from fleetlake.operators.components import connected_components
from fleetlake.operators.joins import join_skewed_aggregate, repeat_rows
from fleetlake.operators.nearest import NearestNeighbourJoin
from fleetlake.operators.quantiles import exact_quantiles
from fleetlake.sources.scratch import materialize

_CELL = ["cell_y", "cell_x"]

# Offsets to a cell itself and to the four of its eight neighbours that follow in row-major order.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def build_traffic_grid(silver: DataFrame, cells_per_degree: int = 64) -> DataFrame:
    """Compute message and vehicle counts, median moving velocity and wiper usage per grid cell.

    One scan produces both the cell totals (null velocity) and the counts per positive velocity.
    """
    velocity = col("velocity")
    velocity_key = explode_outer(when(velocity > 0, array(lit(None), velocity)))
    cell_stats = (
        silver.where(has_valid_position())
        .select(*grid_cell(cells_per_degree), "vin", "wipers_state", "velocity")
        .withColumn("velocity", velocity_key)
        .groupBy(*_CELL, "velocity")
        .agg(
            count("*").alias("messages"),
            count_distinct(when(velocity.isNull(), col("vin"))).alias("vehicles"),
            avg(col("wipers_state").cast("int")).alias("wipers_share"),
        )
    )
    cell_stats = materialize(cell_stats, "cell-tallies")
    quantiles = {"median_velocity": 0.5}
    medians = exact_quantiles(
        cell_stats, "velocity", quantiles, by=_CELL, weight="messages"
    )
    cells = cell_stats.where(velocity.isNull()).join(medians, _CELL, "left")
    return cells.select(*_CELL, "messages", "vehicles", *quantiles, "wipers_share")


def find_stop_sites(
    silver: DataFrame, cells_per_degree: int = 512, min_vehicles: int = 2
) -> DataFrame:
    """Return grid cells where at least `min_vehicles` stopped, clustered into sites by adjacency."""
    stationary = silver.where((col("velocity") == 0) & has_valid_position())
    stops = materialize(
        stationary.select(*grid_cell(cells_per_degree), "vin").distinct(), "stays"
    )
    dense_cells = stops.groupBy(*_CELL).agg(count("*").alias("vehicles"))
    dense_cells = materialize(
        dense_cells.where(col("vehicles") >= min_vehicles), "busy-cells"
    )

    # Node IDs are row-major, with a padding column so that adjacency does not wrap between rows.
    offset = 180 * cells_per_degree + 1
    row_length = 2 * offset + 1

    def to_node_id(y: Column, x: Column) -> Column:
        return (y.cast("long") + offset) * row_length + x + offset

    cells = dense_cells.withColumn("node", to_node_id(col("cell_y"), col("cell_x")))
    neighbours = array(
        *[col("node") + dy * row_length + dx for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS]
    )
    edges = cells.select(col("node").alias("a"), explode(neighbours).alias("b")).join(
        cells.select(col("node").alias("b")), "b", "semi"
    )
    site_id = col("component")
    clustered_cells = cells.join(connected_components(edges), "node")
    vehicle_counts = (
        stops.join(clustered_cells, _CELL)
        .groupBy(site_id)
        .agg(count_distinct("vin").alias("visitors"))
    )
    return join_skewed_aggregate(clustered_cells, vehicle_counts, "component").select(
        *_CELL,
        "vehicles",
        (floor(site_id / row_length) - offset).cast("int").alias("site_y"),
        (site_id % row_length - offset).cast("int").alias("site_x"),
        col("component_size").alias("site_cells"),
        col("visitors").alias("site_vehicles"),
    )


def suggest_missing_vins(
    messages: DataFrame, max_gap_ms: int = 5 * MINUTE_MS, max_km: float = 5.0
) -> DataFrame:
    """Match each blank-VIN message to the nearby vehicle of the same type closest in time."""
    type_cols = ["manufacturer", "model", "year"]
    point_cols = ["timestamp", "latitude", "longitude"]
    complete = messages.dropna(subset=[*type_cols, *point_cols]).where(
        has_valid_position()
    )
    cleaned = with_trimmed_manufacturer(complete)
    missing_vin = (
        cleaned.where(is_blank(col("vin"))).groupBy(*type_cols, *point_cols).count()
    )
    missing_vin = materialize(missing_vin, "orphans")
    nearest = NearestNeighbourJoin(type_cols, max_gap_ms, max_km).search(
        missing_vin, filter_has_vin(cleaned)
    )
    suggestions = missing_vin.join(nearest, [*type_cols, *point_cols], "left").select(
        *point_cols, col("vin").alias("suggested_vin"), "gap_ms", "count"
    )
    return repeat_rows(suggestions, "count")
