"""Reports on raw changes that have landed but are not yet loaded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from editlens.frames import aliased_columns, scalar_aggregate
from editlens.functions.json_values import JsonValue, with_json
from editlens.functions.text import has_bot_name
from editlens.operators.changes import BOT, accepted, route_changes
from editlens.runtime import checkpoint_rows


def route_counts(changes: DataFrame) -> DataFrame:
    """Count human, bot and rejected changes per run attempt."""
    grouped = route_changes(changes).groupBy("run_id", "ingested_at", "route")
    return grouped.agg(*aliased_columns(n_rows="count(*)"))


def classify_bots(changes: DataFrame) -> DataFrame:
    """Count accepted bot changes per account and show whether they matched by flag or by name.

    ``ignored_flags`` counts changes whose ``bot`` key is present but falsy, such as ``"bot": ""``.
    """
    return (
        accepted(route_changes(changes), "route", "bot_flag")
        .groupBy("user")
        .agg(
            *aliased_columns(
                total_changes="count(*)",
                name_matches=has_bot_name("`user`"),
                flagged_changes="count_if(bot_flag)",
                ignored_flags="count_if(NOT bot_flag)",
                bot_changes=f"count_if(route = '{BOT}')",
            )
        )
    )


def payload_field_profile(changes: DataFrame) -> DataFrame:
    """Report how often and when each top-level key and JSON type occurs, to detect schema drift."""
    exploded_fields = (
        with_json(changes, "payload", "members", "map<string, variant>")
        .filter("members IS NOT NULL")
        .selectExpr(
            "ingested_at", "posexplode_outer(members) AS (place, field_name, value)"
        )
    )
    # Each object has one row at position 0 (null if empty), so the same pass also counts objects.
    profile = checkpoint_rows(
        exploded_fields.groupBy(
            "field_name", *aliased_columns(json_type=JsonValue.of("value").json_type)
        ).agg(
            *aliased_columns(
                occurrences="count(*)",
                first_seen="min(ingested_at)",
                last_seen="max(ingested_at)",
                objects="count_if(coalesce(place, 0) = 0)",
            )
        )
    )
    pct_of_objects = (
        100.0 * col("occurrences") / scalar_aggregate(profile, "sum(objects)")
    )
    field_stats = profile.filter("field_name IS NOT NULL").drop("objects")
    return field_stats.withColumn("pct_of_objects", pct_of_objects)
