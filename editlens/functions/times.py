"""Expressions on UTC ``TIMESTAMP_NTZ`` values that are independent of the session time zone.

``date_trunc``, ``unix_timestamp`` and datetime literals all apply a time zone conversion, which
shifts timestamps that fall in a daylight-saving gap. Arguments are column names or SQL expressions.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

HOUR = timedelta(hours=1)

# Spark datetime pattern for timestamps in the feed and the archive.
TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def to_naive_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime; naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def start_of_hour(dt: datetime) -> datetime:
    """Truncate ``dt`` to the start of its UTC hour."""
    return to_naive_utc(dt).replace(minute=0, second=0, microsecond=0)


def time_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``TIMESTAMP_NTZ`` literal in UTC."""
    return expr(f"TIMESTAMP_NTZ '{to_naive_utc(dt).isoformat()}'")


def interval_literal(duration: timedelta) -> Column:
    """Return ``duration`` as an interval literal."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def date_of(ts: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(f"CAST({ts} AS DATE)")


def week_of(ts: str) -> Column:
    """Return the week start date (Monday) of a timestamp."""
    return expr(f"trunc(CAST({ts} AS DATE), 'week')")


def hour_of(ts: str) -> Column:
    """Truncate a timestamp to the hour."""
    return expr(
        f"CAST(CAST({ts} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({ts}))"
    )


def to_whole_seconds(ts: str) -> Column:
    """Return whole seconds since year 1; this early epoch ensures truncation always rounds down."""
    return expr(f"CAST({ts} - TIMESTAMP_NTZ '0001-01-01 00:00:00' AS BIGINT)")
