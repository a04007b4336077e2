"""Hourly edit volume forecast, used as a baseline for detecting spikes and failed loads."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, datediff, greatest, lit

from editlens.frames import aliased_columns, scalar_aggregate
from editlens.functions.times import (
    HOUR,
    date_of,
    interval_literal,
    start_of_hour,
    time_literal,
)
from editlens.operators.hours import explode_hours
from editlens.reports.volume import hourly_volume
from editlens.runtime import checkpoint_rows

WEEK_HOURS = 7 * 24

# Weight of the most recent day, scaled up because percentile() requires integer weights.
_FULL_WEIGHT = 2**20


def volume_forecast(
    edits: DataFrame,
    start: datetime,
    hours: int = WEEK_HOURS,
    half_life_days: float = 28,
) -> DataFrame:
    """Forecast edit volume for ``hours`` hours from ``start``, using all earlier days with edits.

    The forecast is an hour-of-day profile multiplied by a weekday or weekend level. The profile
    pools each hour with its two neighbours. Both are weighted medians, so the baseline is robust
    to the spikes and outages it is meant to expose. A day's weight decays exponentially with a
    half-life of ``half_life_days``. Actual counts are returned alongside the forecast.
    """
    start = start_of_hour(start)
    start_ts = time_literal(start)
    end_ts = time_literal(start + timedelta(hours=hours))
    event_ts = col("event_timestamp")

    past_volume = checkpoint_rows(hourly_volume(edits.filter(event_ts < start_ts)))
    age_days = datediff(
        scalar_aggregate(past_volume, "max(hour_bucket)").cast("date"),
        date_of("hour_bucket"),
    )
    weight = ceil(_FULL_WEIGHT * F.pow(0.5, age_days / half_life_days))
    history = _with_seasonal_features(
        _fill_active_days(past_volume).filter(col("hour_bucket") < start_ts)
    )
    history = history.withColumn("weight", greatest(weight, lit(1)))
    profile = (
        history.selectExpr("*", "explode(array(-1, 0, 1)) AS shift")
        .groupBy(*aliased_columns(time_of_day="pmod(time_of_day + shift, 24)"))
        .agg(*aliased_columns(typical="percentile(edits_in_hour, 0.5, weight)"))
    )
    levels = (
        history.join(profile, "time_of_day")
        .groupBy("weekend")
        .agg(
            *aliased_columns(
                level="percentile(try_divide(edits_in_hour, typical), 0.5, weight)"
            )
        )
    )

    horizon = edits.sparkSession.range(hours, numPartitions=1).select(
        (start_ts + col("id") * interval_literal(HOUR)).alias("hour_bucket")
    )
    return (
        _with_seasonal_features(horizon)
        .join(profile, "time_of_day", "left")
        .join(levels, "weekend", "left")
        .join(
            hourly_volume(edits.filter((event_ts >= start_ts) & (event_ts < end_ts))),
            "hour_bucket",
            "left",
        )
        .selectExpr(
            "hour_bucket",
            "coalesce(edits_in_hour, 0) AS actual_edits",
            "coalesce(typical, 0D) * coalesce(level, 1D) AS forecast_edits",
        )
    )


def _fill_active_days(volume: DataFrame) -> DataFrame:
    """Zero-fill missing hours on days with edits. Days with none are skipped as uninformative."""
    day_starts = volume.selectExpr(
        "CAST(CAST(hour_bucket AS DATE) AS TIMESTAMP_NTZ) AS midnight"
    )
    days = day_starts.distinct().selectExpr(
        "midnight", "midnight + INTERVAL 23 HOUR AS last_hour"
    )
    calendar = explode_hours(days, "midnight", "last_hour", "hour_bucket").select(
        "hour_bucket"
    )
    return calendar.join(volume, "hour_bucket", "left").fillna(0)


def _with_seasonal_features(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "hour(hour_bucket) AS time_of_day", "weekday(hour_bucket) >= 5 AS weekend"
    )
