"""Data quality reports for the stored tables: freshness, nulls, duplicates and dead letters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, xxhash64

from editlens.frames import (
    union_by_table_name,
    aliased_columns,
    scalar_aggregate,
    union_with_label,
)
from editlens.functions.numbers import rounded_percent
from editlens.functions.times import date_of
from editlens.operators.joins import broadcast_if_small
from editlens.runtime import checkpoint_with_metrics
from editlens.schemas import BOT_TABLE, HUMAN_TABLE
from editlens.sources.datasets import StoredTables

# Maps each null-count column of ``null_profile`` to its SQL predicate.
NULL_CHECKS = {
    "null_event_id": "event_id IS NULL",
    "null_or_empty_title": "coalesce(title, '') = ''",
    "null_or_empty_user": "coalesce(`user`, '') = ''",
    "null_timestamp": "event_timestamp IS NULL",
    "null_ingested_at": "ingested_at IS NULL",
    "null_byte_delta": "byte_delta IS NULL",
}


def table_health(tables: StoredTables) -> DataFrame:
    """Return the row count and freshness of each table, including empty tables."""

    def summarize_table(df: DataFrame) -> DataFrame:
        daily_stats = df.groupBy(date_of("ingested_at")).agg(
            *aliased_columns(
                stored="count(*)", newest="max(ingested_at)", oldest="min(ingested_at)"
            )
        )
        return daily_stats.selectExpr(
            "coalesce(sum(stored), 0) AS total_rows",
            "max(newest) AS last_ingested",
            "min(oldest) AS first_ingested",
            "count(oldest) AS days_loaded",
        )

    return union_with_label(
        "table_name",
        {name: summarize_table(df) for name, df in tables.by_name().items()},
    )


def null_profile(edits: DataFrame) -> DataFrame:
    """Return one row with null and empty counts for key fields and the anonymous edit percentage."""
    null_count_exprs = {
        name: f"count_if({predicate})" for name, predicate in NULL_CHECKS.items()
    }
    counts = edits.agg(
        *aliased_columns(
            total_rows="count(*)",
            **null_count_exprs,
            anonymous="count_if(user_is_anon)",
        )
    )
    return counts.select(
        "total_rows",
        *null_count_exprs,
        rounded_percent("anonymous", "total_rows", 2).alias("anon_pct"),
    )


def duplicate_rate(edits: DataFrame, bot_edits: DataFrame) -> DataFrame:
    """Return the duplicate row count and percentage per table; all null IDs count as duplicates."""
    return _id_statistics(edits, bot_edits).select(
        "table_name",
        *aliased_columns(
            total_rows="stored_rows",
            unique_event_ids="known_ids",
            duplicate_rows="stored_rows - known_ids",
            duplicate_pct=rounded_percent("stored_rows - known_ids", "stored_rows", 4),
        ),
    )


def dedup_audit(edits: DataFrame, bot_edits: DataFrame) -> DataFrame:
    """Summarize duplicate IDs per table. ``total_rows`` is the row count after deduplication."""
    return _id_statistics(edits, bot_edits).select(
        "table_name",
        *aliased_columns(
            total_rows="id_groups",
            unique_event_ids="known_ids",
            max_duplicates="most_copies",
            events_with_duplicates="repeated_ids",
        ),
    )


def _id_statistics(edits: DataFrame, bot_edits: DataFrame) -> DataFrame:
    def summarize_ids(df: DataFrame) -> DataFrame:
        id_counts = df.groupBy("event_id").agg(*aliased_columns(copies="count(*)"))
        return id_counts.selectExpr(
            "coalesce(sum(copies), 0) AS stored_rows",
            "count(*) AS id_groups",
            "count(event_id) AS known_ids",
            "max(copies) AS most_copies",
            "count_if(copies > 1) AS repeated_ids",
        )

    return union_by_table_name(summarize_ids(edits), summarize_ids(bot_edits))


def redelivery_audit(edits: DataFrame, bot_edits: DataFrame) -> DataFrame:
    """Return each duplicated event with its copies per table and its window and version counts.

    ID hashes are counted first so that only rows with duplicate IDs are compared.
    """
    all_edits = union_by_table_name(edits, bot_edits)
    id_hash = xxhash64("event_id")
    hash_counts = all_edits.groupBy(id_hash.alias("id_hash")).count()
    duplicate_hashes, metrics = checkpoint_with_metrics(
        hash_counts.filter("count > 1").drop("count"), ids="count(*)"
    )
    duplicate_hashes = broadcast_if_small(duplicate_hashes, 8 * metrics["ids"])
    content_struct = "struct(title, `user`, byte_delta, comment, event_timestamp)"
    return (
        all_edits.join(duplicate_hashes, id_hash == col("id_hash"), "semi")
        .groupBy("event_id")
        .agg(
            *aliased_columns(
                human_copies=f"count_if(table_name = '{HUMAN_TABLE}')",
                bot_copies=f"count_if(table_name = '{BOT_TABLE}')",
                windows="count(DISTINCT window_start)",
                versions=f"count(DISTINCT {content_struct})",
                first_ingested="min(ingested_at)",
                last_ingested="max(ingested_at)",
            )
        )
        .filter("human_copies + bot_copies > 1")
    )


def dlq_errors(dead_letters: DataFrame) -> DataFrame:
    """Return the count and first and last occurrence of each error, most frequent first.

    Errors are free text and may be unique per row, so the total is computed without a global window.
    """
    error_stats = dead_letters.groupBy("error").agg(
        *aliased_columns(
            occurrences="count(*)",
            first_seen="min(ingested_at)",
            last_seen="max(ingested_at)",
        )
    )
    return (
        error_stats.withColumn("all_rows", scalar_aggregate(dead_letters, "count(*)"))
        .withColumn("pct_of_errors", rounded_percent("occurrences", "all_rows", 2))
        .drop("all_rows")
        .orderBy(desc("occurrences"), asc_nulls_last("error"))
    )
