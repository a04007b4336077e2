"""Edit volume by event hour. The first aggregation reduces the data to 8,760 rows per year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, hour, when

from editlens.frames import top_n, aliased_columns
from editlens.functions.numbers import rounded_ratio
from editlens.functions.times import hour_of
from editlens.operators.hours import hours_spanned
from editlens.runtime import checkpoint_rows

ROLLING_HOURS = 6


def hourly_volume(edits: DataFrame) -> DataFrame:
    """Compute ``edits_in_hour`` for each ``hour_bucket`` that has edits."""
    return (
        edits.filter("event_timestamp IS NOT NULL")
        .groupBy(hour_of("event_timestamp").alias("hour_bucket"))
        .agg(*aliased_columns(edits_in_hour="count(*)"))
    )


def rolling_volume(
    edits: DataFrame, window_size: int = ROLLING_HOURS, limit: int | None = 48
) -> DataFrame:
    """Return the latest hours with a rolling sum and average over ``window_size`` non-empty hours.

    Empty hours are skipped, not counted as 0, so the window frame extends further back over a gap.
    """
    hourly_counts = hourly_volume(edits)
    if limit is not None:
        hourly_counts = top_n(
            hourly_counts, limit + window_size - 1, desc("hour_bucket")
        )
    window = Window.orderBy("hour_bucket").rowsBetween(1 - window_size, 0)
    rolling_stats = (
        hourly_counts.withColumn(
            "rolling_6hr_total", F.sum("edits_in_hour").over(window)
        )
        .withColumn("hours", F.count("*").over(window))
        .withColumn("rolling_6hr_avg", rounded_ratio("rolling_6hr_total", "hours", 2))
        .drop("hours")
    )
    return top_n(rolling_stats, limit, desc("hour_bucket"))


def volume_anomalies(edits: DataFrame, factor: float = 2.0) -> DataFrame:
    """Classify each hour as ``surge``, ``drop`` or ``normal`` against its hour-of-day median."""
    count = col("edits_in_hour")
    median = col("usual_edits")
    status = when(count > median * factor, "surge").when(
        count * factor < median, "drop"
    )
    hourly_counts = checkpoint_rows(hourly_volume(edits))
    return (
        hours_spanned(hourly_counts, "hour_bucket")
        .join(hourly_counts, "hour_bucket", "left")
        .fillna(0)
        .withColumn(
            "usual_edits", F.median(count).over(Window.partitionBy(hour("hour_bucket")))
        )
        .withColumn("status", status.otherwise("normal"))
    )
