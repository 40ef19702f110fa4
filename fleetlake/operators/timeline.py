"""Skew-resistant window operations over per-vehicle time series.

A window partitioned by `vin` fails on a hot key, such as a test car that sends a third of all
messages. This module splits each vehicle's rows into time blocks, one hour by default. Windows run
within each block, and only one or two summary rows per block enter the per-vehicle window. Callers
deduplicate first; with one row per timestamp, an hourly block has at most 3.6 million rows. Callers
that keep several rows per timestamp use a `sliced` timeline to avoid skew from stuck clocks.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    every,
    explode,
    last,
    lead,
    lit,
    pmod,
    spark_partition_id,
    struct,
    try_subtract,
    when,
)

from fleetlake.functions.clock import HOUR_MS, floor_div
from fleetlake.operators.joins import union_by_name
from fleetlake.sources.parquet import estimate_task_count
from fleetlake.sources.scratch import materialize

# An aggregate function that can also merge its own partial results, such as `F.sum` or `F.max`.
MergeFn = Callable[[Column], Column]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Path:
    """A measure that sums `distance` between consecutive non-null `point` values within a run."""

    name: str
    point: Column
    distance: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Timeline:
    """Window operations per `key`, ordered by the non-null integer `time`, then by `tiebreak`.

    Blocks are time intervals of length `block` or, if `sliced`, evenly sized range partitions.
    Both modes produce the same results.
    """

    key: str = "vin"
    time: str = "timestamp"
    tiebreak: tuple[str, ...] = ()
    block: int = HOUR_MS
    sliced: bool = False

    def running(
        self,
        df: DataFrame,
        merge_fn: MergeFn,
        values: Mapping[str, Column],
        around: DataFrame | None = None,
        witnesses: DataFrame | None = None,
    ) -> DataFrame:
        """Add a running aggregate of each value per key, including the current row and its ties.

        Each block starts from a seed row holding the aggregate of all earlier blocks.

        If `around` is given, time blocks containing none of its keys and times are pruned and the
        remaining rows are deduplicated, which suits an idempotent aggregate such as `F.max`.
        Seeds for time blocks can be computed from `witnesses`, a smaller DataFrame that aggregates
        to the same value in each block.
        """
        num_partitions = estimate_task_count(df)
        df = self._in_blocks(df, num_partitions)
        history_df = (
            df if witnesses is None or self.sliced else self._in_time_blocks(witnesses)
        )
        seed_cols = {name: f"_seed_{name}" for name in values}
        preceding_blocks = _preceding_frame(
            Window.partitionBy(self.key).orderBy("_block")
        )
        seeds_df = (
            history_df.groupBy(self.key, "_block")
            .agg(
                *[
                    merge_fn(values[name]).alias(seed_col)
                    for name, seed_col in seed_cols.items()
                ]
            )
            .withColumns(
                {c: merge_fn(col(c)).over(preceding_blocks) for c in seed_cols.values()}
            )
        )
        if around is not None and not self.sliced:
            blocks_df = (
                self._in_time_blocks(around).select(self.key, "_block").distinct()
            )
            df, seeds_df = (
                left_df.join(blocks_df, blocks_df.columns, "semi")
                for left_df in (df, seeds_df)
            )
        if around is not None:
            df = df.distinct()
        is_seed = col(self.time).isNull()
        agg_exprs = {
            name: merge_fn(when(is_seed, col(seed_col)).otherwise(values[name]))
            for name, seed_col in seed_cols.items()
        }
        return (
            self._gather(union_by_name([df, seeds_df]), num_partitions)
            .withColumns(
                {
                    name: expr.over(self._block_window)
                    for name, expr in agg_exprs.items()
                }
            )
            .where(~is_seed)
            .drop("_block", *seed_cols.values())
        )

    def steps(
        self,
        df: DataFrame,
        value: Column,
        predicate: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Return the `previous` and `current` values of consecutive rows that match `predicate`.

        Requires one row per key and time, and a non-null `value`.
        """
        previous = col("previous")
        current = col("current")
        block_window = self._block_window
        num_partitions = estimate_task_count(df)
        pairs_df = self._gather(
            self._in_blocks(df, num_partitions), num_partitions
        ).withColumn("current", value)
        pairs_df = pairs_df.select(
            self.key,
            self.time,
            F.lag(current).over(block_window).alias("previous"),
            current,
            lead("_block").over(block_window).alias("_next_block"),
        )
        # Each block's first and last rows get a null `_lane` so they can be paired across blocks.
        pairs_df = pairs_df.withColumn(
            "_lane", when(previous.isNotNull(), col("_next_block"))
        )
        boundary_window = Window.partitionBy(self.key, "_lane").orderBy(self.time)
        return (
            pairs_df.where(col("_lane").isNull() | predicate(previous, current))
            .withColumn(
                "previous", coalesce(previous, F.lag(current).over(boundary_window))
            )
            .where(previous.isNotNull() & predicate(previous, current))
            .select(self.key, previous, current)
        )

    def trailing_sums(
        self, df: DataFrame, span: int, values: Mapping[str, Column]
    ) -> DataFrame:
        """Add a rolling sum of each value over the half-open interval [time - `span`, time).

        Rows near the end of a block are replicated into the next. Spark recomputes a sliding frame
        for every row, so the sum is calculated as the difference of two cumulative sums instead.
        """
        width = max(self.block, 4 * span)
        time = col(self.time)
        block_shift = col("_lent")
        offset = pmod(time, lit(width))
        block_shifts = when(offset >= width - span, lit([0, 1])).otherwise(lit([0]))
        df = df.withColumn("_lent", explode(block_shifts)).withColumns(
            {
                "_block": floor_div(time, width) + block_shift,
                "_offset": offset - block_shift * width,
            }
        )
        window = Window.partitionBy(self.key, "_block").orderBy("_offset")

        def cumsum(value: Column, lag: int) -> Column:
            total = F.sum(value).over(
                window.rangeBetween(Window.unboundedPreceding, -lag)
            )
            return coalesce(total, lit(0))

        sums = {
            name: cumsum(value, 1) - cumsum(value, span + 1)
            for name, value in values.items()
        }
        return (
            df.withColumns(sums)
            .where(block_shift == 0)
            .drop("_lent", "_block", "_offset")
        )

    def runs(
        self,
        df: DataFrame,
        measures: Mapping[str, tuple[MergeFn, Column]],
        label: Column | None = None,
        max_gap: int | None = None,
        path: Path | None = None,
    ) -> DataFrame:
        """Sessionize rows into maximal runs with the same `label` and no gap above `max_gap`.

        Returns one row per run with the key, `label`, `start`, `end`, `next_start` (of the key's
        next run, if any) and the measures. Rows with the same time must have the same label.

        Each row starts as its own run. Adjacent runs are merged in two passes: first within each
        block, then across block boundaries for each key.
        """
        time = col(self.time)
        block_window = self._block_window
        num_partitions = estimate_task_count(df)
        merge_fns = {name: merge_fn for name, (merge_fn, _) in measures.items()}
        measure_cols = {name: value for name, (_, value) in measures.items()}
        if path:
            waypoint = struct(
                time.alias("time"), *self.tiebreak, path.point.alias("point")
            )
            waypoint = when(path.point.isNotNull(), waypoint)
            merge_fns |= {path.name: F.sum, "_first_stop": F.min, "_last_stop": F.max}
            measure_cols |= {
                path.name: lit(0.0),
                "_first_stop": waypoint,
                "_last_stop": waypoint,
            }
        initial_runs_df = self._gather(
            self._in_blocks(df, num_partitions), num_partitions
        ).withColumns(
            {
                **measure_cols,
                "label": lit(0) if label is None else label,
                "start": time,
                "end": time,
                "next_start": lead(time).over(block_window),
                "_opens_block": F.lag(time).over(block_window).isNull(),
            }
        )

        def merge_runs(
            runs_df: DataFrame,
            partition_col: str,
            window: WindowSpec,
            can_merge: Column,
        ) -> DataFrame:
            start = col("start")
            next_start = col("next_start")
            previous_end = F.lag("end").over(window)
            continues_run = can_merge & F.lag("label").over(window).eqNullSafe(
                col("label")
            )
            if max_gap is not None:
                continues_run &= try_subtract(start, previous_end) <= max_gap
            new_run_start = when(
                previous_end.isNotNull() & continues_run, None
            ).otherwise(start)
            runs_df = runs_df.withColumn("_own_start", new_run_start)
            runs_df = runs_df.withColumn(
                "_start", F.max("_own_start").over(_cumulative_frame(window))
            )
            if path:
                origin = col("_origin")
                distance = path.distance(origin["point"], col("_first_stop.point"))
                distance = coalesce(
                    when(origin["time"] >= col("_start"), distance), lit(0.0)
                )
                runs_df = runs_df.withColumn(
                    "_origin",
                    last("_last_stop", ignorenulls=True).over(_preceding_frame(window)),
                ).withColumn(path.name, col(path.name) + distance)
            return runs_df.groupBy(
                self.key, partition_col, col("_start").alias("start"), "label"
            ).agg(
                F.max("end").alias("end"),
                when(every(next_start.isNotNull()), F.max(next_start)).alias(
                    "next_start"
                ),
                F.max("_opens_block").alias("_opens_block"),
                *[
                    merge_fn(col(name)).alias(name)
                    for name, merge_fn in merge_fns.items()
                ],
            )

        block_runs_df = merge_runs(
            initial_runs_df, "_block", block_window, can_merge=lit(True)
        )
        is_interior = ~col("_opens_block") & col("next_start").isNotNull()
        boundary_window = Window.partitionBy(self.key, "_lane").orderBy(
            "_block", "start"
        )
        block_runs_df = (
            block_runs_df.withColumn("_lane", when(is_interior, col("_block")))
            .repartition(num_partitions, self.key, "_lane")
            .withColumn(
                "next_start",
                coalesce("next_start", lead("start").over(boundary_window)),
            )
        )
        merged_df = merge_runs(
            block_runs_df, "_lane", boundary_window, can_merge=col("_opens_block")
        )
        measure_names = [*measures, *([path.name] if path else [])]
        return merged_df.select(
            self.key, "label", "start", "end", "next_start", *measure_names
        )

    def _in_blocks(self, df: DataFrame, num_partitions: int) -> DataFrame:
        if not self.sliced:
            return self._in_time_blocks(df)
        partitioned_df = df.repartitionByRange(
            num_partitions, self.key, self.time, *self.tiebreak
        )
        return materialize(
            partitioned_df.withColumn("_block", spark_partition_id()), "slices"
        )

    def _in_time_blocks(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_block", floor_div(col(self.time), self.block))

    def _gather(self, df: DataFrame, num_partitions: int) -> DataFrame:
        """Repartition for the block window early to avoid shuffling derived columns."""
        return df.repartition(num_partitions, self.key, "_block")

    @property
    def _block_window(self) -> WindowSpec:
        return Window.partitionBy(self.key, "_block").orderBy(self.time, *self.tiebreak)


VEHICLE_TIMELINE = Timeline()
