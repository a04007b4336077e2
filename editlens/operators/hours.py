"""Assign changes to hourly load windows and expand time ranges into hours."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr

from editlens.frames import aliased_columns
from editlens.functions.json_values import field, with_fields
from editlens.functions.times import hour_of, start_of_hour, time_literal
from editlens.operators.joins import broadcast_if_small
from editlens.operators.ordering import with_rank
from editlens.runtime import checkpoint_rows

# Change types that count as edits.
EDIT_TYPES = ("edit", "new")

# Maximum number of changes per fetch: 20 pages of 500.
WINDOW_CAP = 10_000


def filter_to_windows(df: DataFrame, hours: Iterable[datetime] | None) -> DataFrame:
    """Filter ``window_start`` to ``hours``, each truncated to the hour; ``None`` keeps all rows."""
    if hours is None:
        return df
    window_starts = [time_literal(start_of_hour(hour)) for hour in hours]
    return df.filter(col("window_start").isin(window_starts))


def select_hour_window(changes: DataFrame, runs: DataFrame) -> DataFrame:
    """Join each run to the ingested edits and new pages in its hourly window, bounds inclusive.

    A change exactly on the hour therefore falls in two windows. Changes without a valid timestamp
    or type are kept so that validation still sees them; those without a timestamp stay in their
    ingestion window. The run log is broadcast when small enough; otherwise adaptive execution
    splits skewed hours.
    """
    timestamped_df = (
        with_fields(changes, "payload", ["type", "timestamp"])
        .filter(expr(f"coalesce({field('type').text}, '')").isin("", *EDIT_TYPES))
        .select(
            "delivery_id",
            "window_start",
            *aliased_columns(event_timestamp=field("timestamp").time),
        )
        .withColumn("own_hour", coalesce(hour_of("event_timestamp"), "window_start"))
    )
    window_starts_sql = """explode(if(event_timestamp = own_hour,
                          array(own_hour, own_hour - INTERVAL 1 HOUR), array(own_hour)))"""
    windowed_df = timestamped_df.select(
        "delivery_id",
        "event_timestamp",
        *aliased_columns(window_start=window_starts_sql),
    )
    run_windows = runs.select("run_id", hour_of("execution_time").alias("window_start"))
    (size_in_bytes,) = runs.selectExpr(
        "coalesce(sum(octet_length(run_id) + 8), 0)"
    ).first()
    return windowed_df.join(
        broadcast_if_small(run_windows, size_in_bytes), "window_start"
    ).select("run_id", "delivery_id", "window_start", "event_timestamp")


def cap_per_window(changes: DataFrame, cap: int = WINDOW_CAP) -> DataFrame:
    """Return the latest ``cap`` deliveries per load window, mirroring the fetch limit."""
    parsed_df = with_fields(changes, "payload", ["timestamp", "rcid"]).select(
        "delivery_id",
        "window_start",
        *aliased_columns(
            event_timestamp=field("timestamp").time, rcid=field("rcid").integer
        ),
    )
    newest_first = [desc("event_timestamp"), desc("rcid"), "delivery_id"]
    # Ranking samples its input first, so checkpoint to avoid parsing every payload twice.
    ranked_df = with_rank(
        checkpoint_rows(parsed_df), keys=["window_start"], order=newest_first
    )
    return ranked_df.filter(col("rank") <= cap).selectExpr(
        "delivery_id", "window_start", "rank AS recency_rank", "event_timestamp", "rcid"
    )


def explode_hours(
    periods: DataFrame, start_column: str, end_column: str, output_column: str
) -> DataFrame:
    """Explode each period into one row per hour, stored in ``output_column``.

    The range runs from the hour-aligned ``start_column`` to ``end_column``, inclusive. Days are
    exploded before hours so that an outlier year does not produce one huge array.
    """
    daily_df = periods.selectExpr(
        "*",
        f"explode(sequence(CAST({start_column} AS DATE), CAST({end_column} AS DATE))) AS _day",
    )
    return (
        daily_df.selectExpr("*", "explode(sequence(0, 23)) AS _hour")
        .withColumn(
            output_column,
            expr("CAST(_day AS TIMESTAMP_NTZ) + make_dt_interval(0, _hour)"),
        )
        .filter(f"{output_column} BETWEEN {start_column} AND {end_column}")
        .drop("_day", "_hour")
    )


def hours_spanned(hourly_df: DataFrame, column: str) -> DataFrame:
    """Return one row per hour from the minimum to the maximum of the hour-aligned ``column``."""
    bounds = hourly_df.selectExpr(
        f"min({column}) AS first_hour", f"max({column}) AS last_hour"
    )
    return explode_hours(bounds, "first_hour", "last_hour", column).select(column)
