"""Last known vehicle state: current values, daily snapshots and point-in-time lookups.

A null signal means "not reported", so each signal is tracked independently. Its latest reading is
the maximum (time, value) pair, which breaks ties deterministically and makes merging summaries
order-independent and idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    inline,
    lead,
    lit,
    pmod,
    struct,
    try_subtract,
    unix_millis,
    when,
)

from fleetlake.functions.clock import DAY_MS, floor_div, received_date
from fleetlake.operators.cleaning import clean, filter_has_vin, filter_has_timestamp
from fleetlake.operators.joins import union_by_name
from fleetlake.operators.timeline import VEHICLE_TIMELINE

# Signals included in the last-state report.
STATE_COLUMNS = ("front_left_door_state", "wipers_state")

FORWARD_FILL_COLUMNS = (*STATE_COLUMNS, "driver_seatbelt_state")
SIGNAL_COLUMNS = ("velocity", *STATE_COLUMNS, "gear_position", "driver_seatbelt_state")

# Columns of a state summary. Each is merged with `max`.
SUMMARY_COLUMNS = ("last_reported_timestamp", *STATE_COLUMNS)

# The lookup join key is salted by hour so one vehicle's messages are spread across tasks.
LOOKUP_SALT_BUCKETS = 8


def _ordered_signal_struct(signal: str, *sort_keys: Column | str) -> Column:
    """Return a struct of the sort keys followed by the signal's `value`, or null if unreported."""
    value = col(signal)
    return when(value.isNotNull(), struct(*sort_keys, value.alias("value")))


def summary_columns(
    states: Sequence[str] = STATE_COLUMNS, is_null_ts: Column | None = None
) -> list[Column]:
    """Return the state summary columns for one message. Null timestamps sort as the latest."""
    is_null_ts = col("timestamp").isNull() if is_null_ts is None else is_null_ts
    sort_keys = is_null_ts.alias("untimed"), when(~is_null_ts, col("timestamp")).alias(
        "timestamp"
    )
    return [
        col("timestamp").alias("last_reported_timestamp"),
        *[_ordered_signal_struct(state, *sort_keys).alias(state) for state in states],
    ]


def build_partial_summaries(
    silver_df: DataFrame, states: Sequence[str] = STATE_COLUMNS, by: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate messages to one summary per vehicle, `by` group and combination of states.

    Summaries are structs, so merging them requires a sort aggregate. This step uses only a hash
    aggregate and leaves few rows to sort.
    """
    aggregated_df = silver_df.groupBy("vin", *by, *states).agg(
        F.max("timestamp").alias("timestamp"),
        F.max(col("timestamp").isNull()).alias("untimed"),
    )
    return aggregated_df.select("vin", *by, *summary_columns(states, col("untimed")))


def merge_summaries(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge state summaries into one row per vehicle and `by` group."""
    keys = ["vin", *by]
    agg_exprs = [
        F.max(name).alias(name) for name in summaries.columns if name not in keys
    ]
    return summaries.groupBy(*keys).agg(*agg_exprs)


def plain_states(
    summaries: DataFrame, states: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Replace each state struct with its `value` field."""
    return summaries.withColumns({state: col(state)["value"] for state in states})


def last_state(
    silver_df: DataFrame, states: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Return each vehicle's latest timestamp and last known states (door and wipers by default)."""
    return plain_states(
        merge_summaries(build_partial_summaries(silver_df, states)), states
    )


def select_last_state_candidates(silver_df: DataFrame) -> DataFrame:
    """Reduce each vehicle's messages to a few rows that give the same `last_state` result."""
    grouped = silver_df.groupBy("vin", *STATE_COLUMNS, col("timestamp").isNull())
    return grouped.agg(F.max("timestamp").alias("timestamp")).select(
        "vin", "timestamp", *STATE_COLUMNS
    )


def find_clock_skewed_states(
    bronze_df: DataFrame, max_age_ms: int = 30 * DAY_MS
) -> DataFrame:
    """Find vehicles whose last known state is affected by a missing or skewed timestamp.

    A message with a null or far-future timestamp stays the latest indefinitely, while one dated
    1970 is always superseded. Each state is therefore recomputed as `trusted_...`, using arrival
    time wherever event time is null, after arrival, or more than `max_age_ms` before it.
    """
    event_ms = col("timestamp")
    received_ms = unix_millis("received_at")
    statuses = when(
        event_ms.between(received_ms - max_age_ms, received_ms), lit(["sound"])
    ).otherwise(lit(["broken", "mended"]))
    status = col("clock")
    corrected_df = (
        clean(bronze_df, keep=["received_at"])
        .withColumn("clock", explode(statuses))
        .withColumn(
            "timestamp", when(status == "mended", received_ms).otherwise(event_ms)
        )
    )
    trusted_cols = {name: f"trusted_{name}" for name in SUMMARY_COLUMNS}
    comparison_df = (
        build_partial_summaries(corrected_df, by=["clock"])
        .groupBy("vin")
        .agg(
            *[
                F.max(when(status != "mended", col(name))).alias(name)
                for name in SUMMARY_COLUMNS
            ],
            *[
                F.max(when(status != "broken", col(c))).alias(trusted_cols[c])
                for c in SUMMARY_COLUMNS
            ],
        )
    )
    trusted_states = [trusted_cols[state] for state in STATE_COLUMNS]
    states_match = struct(*STATE_COLUMNS).eqNullSafe(struct(*trusted_states))
    return plain_states(comparison_df, [*STATE_COLUMNS, *trusted_states]).where(
        ~states_match
    )


def get_last_signals(silver_df: DataFrame) -> DataFrame:
    """Return the latest value (as a string), timestamp and age per vehicle and reported signal."""
    latest_df = (
        filter_has_timestamp(silver_df)
        .groupBy("vin")
        .agg(
            F.max("timestamp").alias("last_ms"),
            *[
                F.max(_ordered_signal_struct(signal, "timestamp")).alias(signal)
                for signal in SIGNAL_COLUMNS
            ],
        )
    )
    signal_structs = [
        struct(
            lit(signal).alias("signal_name"),
            col(signal)["value"].cast("string").alias("signal_value"),
            col(signal)["timestamp"].alias("reported_ms"),
            try_subtract("last_ms", col(signal)["timestamp"]).alias("age_ms"),
        )
        for signal in SIGNAL_COLUMNS
    ]
    return latest_df.select("vin", inline(array(*signal_structs))).dropna(
        subset="reported_ms"
    )


def forward_fill(silver_df: DataFrame) -> DataFrame:
    """Forward-fill the door, wiper and seatbelt states for every timestamped message.

    States are filled over distinct timestamps to bound the block size, then joined back to the
    messages so Spark can split a skewed join key caused by a stuck clock.
    """
    join_keys = ["vin", "timestamp"]
    messages_df = filter_has_timestamp(silver_df)
    deduped_df = messages_df.groupBy(*join_keys).agg(
        *[F.max(s).alias(s) for s in FORWARD_FILL_COLUMNS]
    )
    fill_exprs = {
        state: _ordered_signal_struct(state, "timestamp")
        for state in FORWARD_FILL_COLUMNS
    }
    filled_df = plain_states(
        VEHICLE_TIMELINE.running(deduped_df, F.max, fill_exprs), FORWARD_FILL_COLUMNS
    )
    return messages_df.select(*join_keys, "velocity").join(filled_df, join_keys)


def get_states_as_of(lookups_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Return the point-in-time state for each (`lookup_id`, `vin`, `as_of_ms`) lookup.

    Messages after a vehicle's latest lookup are filtered out first. Each lookup is then sorted
    together with the messages in its own hour, which avoids joining it to the full history.
    Earlier hours contribute only a few pre-aggregated rows each.
    """
    lookups_df = lookups_df.withColumnRenamed("as_of_ms", "timestamp")
    probes_df = filter_has_timestamp(filter_has_vin(lookups_df)).select(
        "vin", "timestamp", lit(True).alias("asked")
    )
    cutoffs_df = probes_df.groupBy("vin").agg(F.max("timestamp").alias("last_asked"))
    event_cols = ["vin", "timestamp", lit(False).alias("asked"), *STATE_COLUMNS]
    block = floor_div(col("timestamp"), VEHICLE_TIMELINE.block)
    salted_df = cutoffs_df.withColumn(
        "lane", explode(lit(list(range(LOOKUP_SALT_BUCKETS))))
    )
    events_df = (
        silver_df.withColumn("lane", pmod(block, lit(LOOKUP_SALT_BUCKETS)))
        .join(salted_df, ["vin", "lane"])
        .where(col("timestamp") <= col("last_asked"))
        .select(*event_cols)
    )
    grouped = events_df.groupBy("vin", block, *STATE_COLUMNS)
    preagg_df = grouped.agg(F.max("timestamp").alias("timestamp")).select(*event_cols)
    fill_exprs = {
        "last_reported_timestamp": when(~col("asked"), col("timestamp")),
        **{
            state: _ordered_signal_struct(state, "timestamp") for state in STATE_COLUMNS
        },
    }
    union_df = union_by_name([events_df, probes_df])
    preagg_df = union_by_name([preagg_df, probes_df])
    filled_df = VEHICLE_TIMELINE.running(
        union_df, F.max, fill_exprs, around=probes_df, witnesses=preagg_df
    )
    result_df = lookups_df.join(
        plain_states(filled_df.where("asked")), ["vin", "timestamp"], "left"
    )
    return result_df.select("lookup_id", *SUMMARY_COLUMNS)


def build_state_intervals(
    silver_df: DataFrame, state: str = "front_left_door_state"
) -> DataFrame:
    """Build a signal's validity intervals per vehicle, each ending when the next one begins."""
    readings_df = (
        silver_df.dropna(subset=["timestamp", state])
        .groupBy("vin", "timestamp")
        .agg(F.max(state).alias(state))
    )
    runs_df = VEHICLE_TIMELINE.runs(
        readings_df, {"readings": (F.sum, lit(1))}, label=col(state)
    )
    return runs_df.select(
        "vin",
        col("start").alias("valid_from"),
        col("next_start").alias("valid_to"),
        col("label").alias(state),
        "readings",
    )


def build_daily_snapshots(bronze_df: DataFrame) -> DataFrame:
    """Build an end-of-day last-state snapshot per received date, from the data received by then.

    Messages are aggregated once per vehicle and day to avoid rescanning the history for each day.
    """
    bronze_df = bronze_df.withColumn("day", received_date())
    daily_df = merge_summaries(
        build_partial_summaries(clean(bronze_df, keep=["day"]), by=["day"]), by=["day"]
    )
    window = Window.partitionBy("vin").orderBy("day")
    cumulative_df = daily_df.withColumns(
        {
            **{column: F.max(column).over(window) for column in SUMMARY_COLUMNS},
            "next_day": lead("day").over(window),
        }
    ).withColumn(
        "all_days", bronze_df.select("day").distinct().agg(collect_set("day")).scalar()
    )
    day, next_day = col("day"), col("next_day")
    valid_dates = F.filter(
        "all_days", lambda d: (d >= day) & (next_day.isNull() | (d < next_day))
    )
    snapshot_date = explode(valid_dates).alias("snapshot_date")
    return plain_states(cumulative_df).select(snapshot_date, "vin", *SUMMARY_COLUMNS)
