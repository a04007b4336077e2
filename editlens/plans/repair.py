"""Data recovery: backfills, archive reconciliation and restore, and dead-letter replay."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from editlens import schemas
from editlens.frames import aliased_columns, scalar_aggregate, union_with_label
from editlens.functions.text import has_bot_name
from editlens.functions.times import hour_of
from editlens.operators.changes import (
    DEFAULT_SITE,
    Site,
    accepted,
    dead_letters,
    route_changes,
)
from editlens.operators.dedup import IncomingEdits, has_real_id, latest_per_event
from editlens.operators.hours import hours_spanned
from editlens.operators.records import enforce_schema
from editlens.plans.loading import ROUTE_TABLES, load_batch, route_batch
from editlens.runtime import checkpoint_rows, park, run_concurrently
from editlens.sources.tables import save_result, save_results
from editlens.sources.warehouse import Warehouse

# Warehouse subdirectory for archive lines that failed validation in the last restore.
REJECTED_LINES = "rejected_archive_lines"


def missed_hours(runs: DataFrame) -> DataFrame:
    """Return the ``window_start`` of every hour in the gaps between successful runs."""
    loaded = _hours_by_outcome(runs).filter("loaded")
    return hours_spanned(loaded, "window_start").join(loaded, "window_start", "anti")


def logged_hours(runs: DataFrame, unloaded_only: bool = False) -> list[datetime]:
    """Return the sorted hours that have runs, optionally only those with no successful run."""
    hours = _hours_by_outcome(runs)
    selected_hours = hours.filter("NOT loaded") if unloaded_only else hours
    return sorted(row.window_start for row in selected_hours.collect())


def _hours_by_outcome(runs: DataFrame) -> DataFrame:
    runs_by_hour = runs.groupBy(hour_of("execution_time").alias("window_start"))
    return runs_by_hour.agg(*aliased_columns(loaded="bool_or(state <=> 'success')"))


def backfill(
    warehouse: Warehouse, runs: DataFrame, changes: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Load the landed changes for all ``missed_hours`` and return one summary row per hour.

    Each row has the landed and rejected counts, plus each edit table's row count after the load.
    """
    missed = park(missed_hours(runs), "missed-hours")
    batch = route_batch(changes.join(missed, "window_start", "semi"), site)
    load_batch(warehouse, batch)

    landed = batch.rows.groupBy("window_start").agg(
        *aliased_columns(landed_rows="count(*)", rejected_rows="count(error)")
    )
    table_count_exprs = aliased_columns(
        human_rows=f"count_if(table_name = '{schemas.HUMAN_TABLE}')",
        bot_rows=f"count_if(table_name = '{schemas.BOT_TABLE}')",
    )
    stored = warehouse.read_all_edits().groupBy("window_start").agg(*table_count_exprs)
    summary = missed.join(landed, "window_start", "left").join(
        stored, "window_start", "left"
    )
    return summary.fillna(0)


def validate_archive_lines(lines: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Validate archive lines against the edit schema and write the results to ``output_dir``.

    Returns two tables: ``accepted`` (typed records with their ``line_id``) and ``rejected``
    (raw lines with their ``error``).
    """
    validated = _validate_lines(lines)
    return save_results(
        {
            "accepted": _get_valid_records(validated),
            "rejected": _get_rejected_lines(validated),
        },
        output_dir,
    )


def restore_from_archive(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Append archived edits whose ID is in neither table and return them with their target table.

    Deduplicates by event ID, keeping the latest ``ingested_at`` and then the highest ``line_id``.
    Records without a real ID cannot be matched and are skipped. The archive has no bot flag, so
    edits are routed by username.
    """
    validated = _validate_lines(lines)
    records = _get_valid_records(validated).filter(has_real_id())
    archived = latest_per_event(records, precedence=("ingested_at", "line_id"))
    existing_ids = IncomingEdits(records).copies_in(
        warehouse.read_all_edits().select("event_id").distinct()
    )
    table_name = when(has_bot_name("`user`"), schemas.BOT_TABLE).otherwise(
        schemas.HUMAN_TABLE
    )
    restored = checkpoint_rows(
        archived.join(existing_ids, "event_id", "anti").select(
            table_name.alias("table_name"), *archived.columns
        )
    )
    writes = [
        partial(
            save_result,
            _get_rejected_lines(validated),
            warehouse.folder(REJECTED_LINES),
        )
    ]
    for (name,) in restored.select("table_name").distinct().collect():
        table = warehouse.tables[name]
        df = restored.filter(col("table_name") == name)
        writes.append(partial(table.append, df.to(table.schema.toNullable())))
    run_concurrently(warehouse.spark, writes)
    return restored


def reconcile_archive(
    lines: DataFrame, edits: DataFrame, bot_edits: DataFrame
) -> DataFrame:
    """Compare archived and stored event IDs per load window, from the first archived window on.

    ``only_archived`` indicates lost inserts; ``only_stored`` indicates missing archive objects.
    """
    key_columns = ["window_start", "event_id"]
    archived = checkpoint_rows(enforce_schema(lines).select(*key_columns)).dropna()
    stored = (
        edits.unionByName(bot_edits)
        .filter(col("window_start") >= scalar_aggregate(archived, "min(window_start)"))
        .select(*key_columns)
        .dropna()
    )
    return (
        union_with_label("side", {"archive": archived, "tables": stored})
        .groupBy(*key_columns)
        .agg(
            *aliased_columns(
                archived="bool_or(side = 'archive')", stored="bool_or(side = 'tables')"
            )
        )
        .groupBy("window_start")
        .agg(
            *aliased_columns(
                archived_ids="count_if(archived)",
                stored_ids="count_if(stored)",
                only_archived="count_if(NOT stored)",
                only_stored="count_if(NOT archived)",
            )
        )
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    validated = enforce_schema(lines)
    line_if_invalid = expr("CASE WHEN error IS NOT NULL THEN line END")
    return park(validated.withColumn("line", line_if_invalid), "checked-lines")


def _get_valid_records(validated: DataFrame) -> DataFrame:
    return validated.filter("error IS NULL").select("line_id", *schemas.EDIT.names)


def _get_rejected_lines(validated: DataFrame) -> DataFrame:
    return validated.filter("error IS NOT NULL").drop(*schemas.EDIT.names)


def replay_dead_letters(
    dlq_records: DataFrame, output_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Reprocess each distinct dead-letter payload, parsing string page sizes as numbers.

    Writes the ``recovered_human``, ``recovered_bot`` and ``still_rejected`` tables to
    ``output_dir`` and returns each payload's outcome. Recovered edits have no load window; review
    them before upserting them into a warehouse.
    """
    payloads = (
        dlq_records.groupBy(col("raw_payload").alias("payload"))
        .agg(*aliased_columns(copies="count(*)", ingested_at="max(ingested_at)"))
        .withColumn("window_start", lit(None).cast(schemas.TIMESTAMP))
    )
    routed = checkpoint_rows(route_changes(payloads, site, repair_sizes=True))
    recovered = {
        f"recovered_{route}": accepted(routed, route=route) for route in ROUTE_TABLES
    }
    save_results({**recovered, "still_rejected": dead_letters(routed)}, output_dir)

    edit_columns = ("event_id", "title", "user", "byte_delta", "event_timestamp")
    return routed.selectExpr(
        "payload AS raw_payload",
        "copies",
        "ingested_at",
        "route",
        "error",
        *(
            f"CASE WHEN error IS NULL THEN `{name}` END AS `{name}`"
            for name in edit_columns
        ),
    )
