"""Forecast the feed's hourly message volume as a baseline for detecting outages and spikes.

The forecast is a daily total multiplied by an hourly profile. The profile is fitted on all training
days, while the total is averaged over days of the same type (weekday or weekend).
"""

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col
from pyspark.sql.types import DoubleType, IntegerType, LongType

from fleetlake.functions.clock import DAY_MS, HOUR_MS, epoch_day, floor_div
from fleetlake.schemas import build_schema
from fleetlake.sources.literal import create_small_table

# Candidate smoothing weights for each adjacent hour. Smoothing reduces noise in a small fleet's
# hourly profile, but only loses detail for a large fleet.
SMOOTHING_GRID = (0.0, 0.05, 0.1, 0.15, 0.2, 0.25)

_FORECAST_SCHEMA = build_schema(
    hour=IntegerType(), actual=LongType(), expected=DoubleType()
)


def _hourly_counts(
    messages: DataFrame, start_date: dt.date, num_days: int
) -> np.ndarray:
    """Count messages per UTC hour, returning a matrix with one row per day."""
    start_ms = epoch_day(start_date) * DAY_MS
    timestamp = col("timestamp")
    in_period = messages.where(
        (timestamp >= start_ms) & (timestamp < start_ms + num_days * DAY_MS)
    )
    counts = np.zeros(num_days * 24, dtype=np.int64)
    for hour, count in (
        in_period.groupBy(floor_div(timestamp - start_ms, HOUR_MS)).count().collect()
    ):
        counts[hour] = count
    return counts.reshape(num_days, 24)


def _fit_hourly_profile(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Return each hour's smoothed share of the daily volume."""
    shares = counts.sum(axis=0) / max(counts.sum(), 1)
    return (1 - 2 * smoothing) * shares + smoothing * (
        np.roll(shares, 1) + np.roll(shares, -1)
    )


def _leave_one_out_error(counts: np.ndarray, smoothing: float) -> float:
    return sum(
        np.abs(
            _fit_hourly_profile(np.delete(counts, i, axis=0), smoothing)
            * held_out.sum()
            - held_out
        ).sum()
        for i, held_out in enumerate(counts)
    )


def forecast_day(
    messages: DataFrame, date: dt.date, training_days: int = 6
) -> DataFrame:
    """Return the `actual` and `expected` message counts for all 24 hours of a UTC date.

    Only days before `date` are used for training. Hours without messages have a count of 0.
    """
    if training_days < 1:
        raise ValueError("a forecast needs at least one training day")
    start_date = date - dt.timedelta(days=training_days)
    counts = _hourly_counts(messages, start_date, training_days + 1)
    history, actual = counts[:-1], counts[-1]

    is_weekend = (start_date.weekday() + np.arange(training_days + 1)) % 7 >= 5
    same_type_days = history[is_weekend[:-1] == is_weekend[-1]]
    daily_total = (
        (same_type_days if len(same_type_days) else history).sum(axis=1).mean()
    )
    smoothing = min(
        SMOOTHING_GRID, key=lambda weight: _leave_one_out_error(history, weight)
    )
    expected = daily_total * _fit_hourly_profile(history, smoothing)
    rows = zip(range(24), actual.tolist(), expected.tolist())
    return create_small_table(messages.sparkSession, rows, _FORECAST_SCHEMA)


def mean_absolute_error(forecast: DataFrame) -> float:
    """Return the mean absolute error between the hourly `expected` and `actual` counts."""
    return forecast.agg(avg(F.abs(col("expected") - col("actual")))).first()[0]
