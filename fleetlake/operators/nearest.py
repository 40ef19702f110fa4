"""Exact nearest-in-time search within a distance limit, without a cross join.

Joining on spatiotemporal cells pairs every probe with every nearby candidate, which is quadratic
around a high-volume vehicle. Instead, candidates are aggregated into nested bounding boxes and
searched by branch and bound. Each probe is compared with the earliest and latest candidate of each
nearby box, and only boxes that could still hold a better match are expanded. Probes are joined to
individual candidates once all remaining boxes are small.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    try_add,
    try_subtract,
    when,
    xxhash64,
)

from fleetlake.functions.geo import distance_km, to_ecef_km
from fleetlake.operators.joins import join_skewed_aggregate, union_by_name
from fleetlake.sources.scratch import materialize

_AXES = ("x", "y", "z")
_POINT = ("timestamp", "latitude", "longitude")

# Each level divides a box's duration by 2 ** _TIME_BITS_PER_LEVEL and its sides by 2.
_TIME_BITS_PER_LEVEL = 4

# At this depth, a box that started kilometres wide covers one timestamp and less than a nanometre.
_LAST_LEVEL = 48


@dataclass(frozen=True)
class NearestNeighbourJoin:
    """Matches rows that have equal `keys` and are within `max_gap_ms` and `max_km` of each other."""

    keys: Sequence[str]
    max_gap_ms: int
    max_km: float
    small_box: int = 256

    def search(self, probes: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the `vin` and `gap_ms` of the candidate nearest in time to each matched probe.

        Both inputs need non-null join keys, `timestamp`, `latitude` and `longitude`, and probes
        must be distinct. Candidates also need a `vin`; ties are broken by the smallest VIN.
        """
        probe_cols = [*self.keys, *_POINT]
        frontier = probes.select(*probe_cols).withColumns(to_ecef_km())
        frontier = frontier.withColumn("box", explode(self._boxes_in_reach()))
        match_dfs = []
        for level in range(_LAST_LEVEL + 1):
            active_boxes = frontier.select("box").distinct()
            nearby = join_skewed_aggregate(
                self._boxed(candidates, level), active_boxes, "box", "semi"
            )
            nearby = nearby.select(*probe_cols, "vin")
            nearby = materialize(nearby if level else nearby.distinct(), "sightings")
            candidates = self._boxed(nearby, level)
            oversized_boxes = (
                candidates.groupBy("box").count().where(col("count") > self.small_box)
            )
            if level == _LAST_LEVEL or oversized_boxes.isEmpty():
                break
            expanded = materialize(
                self._open_boxes(frontier, candidates, level + 1), "visits"
            )
            match_dfs.append(expanded.select(*probe_cols, "match"))
            frontier = expanded.where("promising").select(*probe_cols, *_AXES, "box")

        leaf_candidates = candidates.select(
            *self.keys, "box", struct(*_POINT, "vin").alias("sighting")
        )
        pairs = frontier.join(leaf_candidates, [*self.keys, "box"])
        match_dfs.append(
            pairs.select(*probe_cols, self._match(col("sighting")).alias("match"))
        )
        matches = union_by_name(match_dfs).where(col("match").isNotNull())
        return (
            matches.groupBy(*probe_cols)
            .agg(F.min("match").alias("best"))
            .select(*probe_cols, "best.*")
        )

    def _boxed(self, candidates: DataFrame, level: int) -> DataFrame:
        return candidates.withColumns(to_ecef_km()).withColumn("box", self._box(level))

    def _open_boxes(
        self, frontier: DataFrame, candidates: DataFrame, level: int
    ) -> DataFrame:
        """Expand the frontier into child boxes and find each probe's best `match` at this level.

        Boxes that could still hold a better match are flagged as `promising`.
        """
        timestamp = col("timestamp")
        candidate = struct(*_POINT, "vin")
        child_boxes = candidates.groupBy(
            *self.keys, "box", self._box(level).alias("inner_box")
        ).agg(
            min_by(candidate, struct(timestamp, "vin")).alias("earliest"),
            min_by(candidate, struct(bitwise_not(timestamp), "vin")).alias("latest"),
            F.min("vin").alias("least_vin"),
            *[F.min(axis).alias(f"min_{axis}") for axis in _AXES],
            *[F.max(axis).alias(f"max_{axis}") for axis in _AXES],
        )

        def clamp(value: str, low: str, high: str) -> Column:
            return least(greatest(value, low), high)

        # Euclidean distance is a lower bound on surface distance; the tolerance covers rounding.
        offsets = [
            col(axis) - clamp(axis, f"min_{axis}", f"max_{axis}") for axis in _AXES
        ]
        min_km = sqrt(reduce(operator.add, [offset * offset for offset in offsets]))
        min_gap_ms = self._gap(
            clamp("timestamp", "earliest.timestamp", "latest.timestamp")
        )
        in_range = (min_km <= self.max_km + 1e-9) & (min_gap_ms <= self.max_gap_ms)
        lower_bound = struct(min_gap_ms.alias("gap_ms"), col("least_vin").alias("vin"))
        endpoint_match = least(self._match(col("earliest")), self._match(col("latest")))
        probe_cols = [*self.keys, *_POINT]
        best_match = col("match")
        return (
            frontier.join(child_boxes, [*self.keys, "box"])
            .where(in_range)
            .select(
                *probe_cols,
                *_AXES,
                "inner_box",
                lower_bound.alias("hope"),
                endpoint_match.alias("tried"),
            )
            .withColumn("match", F.min("tried").over(Window.partitionBy(*probe_cols)))
            .withColumn("promising", best_match.isNull() | (col("hope") < best_match))
            .where(col("promising") | (col("tried") == best_match))
            .select(
                *probe_cols, *_AXES, col("inner_box").alias("box"), "match", "promising"
            )
        )

    def _gap(self, timestamp: Column) -> Column:
        probe_ts = col("timestamp")
        return try_subtract(greatest(probe_ts, timestamp), least(probe_ts, timestamp))

    def _match(self, candidate: Column) -> Column:
        gap_ms = self._gap(candidate["timestamp"])
        within_radius = (
            distance_km(struct("latitude", "longitude"), candidate) <= self.max_km
        )
        return when(
            (gap_ms <= self.max_gap_ms) & within_radius,
            struct(gap_ms.alias("gap_ms"), candidate["vin"].alias("vin")),
        )

    def _slot(self, timestamp: Column, level: int) -> Column:
        bits = (2 * self.max_gap_ms).bit_length() - _TIME_BITS_PER_LEVEL * level
        return shiftright(timestamp, max(bits, 0))

    def _cell(self, coordinate: Column, level: int) -> Column:
        return floor(coordinate / (8 * self.max_km / 2**level))

    def _box(self, level: int) -> Column:
        """Return the box hash. Colliding boxes are searched as one, which cannot affect results."""
        cells = [self._cell(col(axis), level) for axis in _AXES]
        indices = [self._slot(col("timestamp"), level), *cells]
        return reduce(xxhash64, indices, xxhash64(*self.keys))

    def _boxes_in_reach(self) -> Column:
        """Return the hashes of the top-level boxes that overlap a probe's search range.

        These boxes are wider than the range, so it overlaps at most two per axis.
        """
        timestamp = col("timestamp")
        max_gap_ms = self.max_gap_ms
        time_bounds = [
            coalesce(try_add(timestamp, lit(offset)), timestamp)
            for offset in (-max_gap_ms, max_gap_ms)
        ]
        index_ranges = [[self._slot(bound, 0) for bound in time_bounds]]
        for axis in _AXES:
            index_ranges.append(
                [
                    self._cell(col(axis) + offset, 0)
                    for offset in (-self.max_km, self.max_km)
                ]
            )

        def add_dimension(boxes: Column, index_range: list[Column]) -> Column:
            indices = sequence(*index_range)
            return flatten(
                transform(
                    boxes, lambda box: transform(indices, lambda i: xxhash64(box, i))
                )
            )

        return reduce(add_dimension, index_ranges, array(xxhash64(*self.keys)))
