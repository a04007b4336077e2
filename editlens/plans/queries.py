"""Batch jobs that read from a data directory and write to a new one, leaving inputs unchanged."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from editlens import schemas
from editlens.frames import aliased_columns, union_with_label
from editlens.functions.times import date_of
from editlens.operators.changes import accepted, dead_letters, route_changes
from editlens.operators.ordering import with_rank
from editlens.plans import loading, merging, migration, publishing, repair
from editlens.runtime import checkpoint_rows, park, run_concurrently, new_scratch_path
from editlens.sources.datasets import (
    read_changes,
    read_edit_tables,
    read_stored_tables,
    read_table,
)
from editlens.sources.tables import Table
from editlens.sources.warehouse import Warehouse


def hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all saved API responses into a warehouse copy and return both edit tables."""
    warehouse = _working_copy(spark, data_dir)
    loading.load_pages(warehouse, read_table(spark, data_dir, "api_pages"))
    return warehouse.read_all_edits()


def load_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed changes into an empty warehouse and return both edit tables."""
    warehouse = Warehouse.create(spark, new_scratch_path(spark, "warehouse"))
    loading.load_changes(warehouse, read_changes(spark, data_dir))
    return warehouse.read_all_edits()


def load_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load after its appends, rerun it and return totals per output and load date."""
    interrupted = _working_copy(spark, data_dir)
    batch = loading.route_batch(read_changes(spark, data_dir))
    initial_steps = (loading.archive_batch, loading.append_batch)
    run_concurrently(
        spark, [partial(step, interrupted, batch) for step in initial_steps]
    )

    restarted = Warehouse.open(spark, interrupted.path)
    loading.load_changes(restarted, read_changes(spark, data_dir))
    return (
        restarted.read_all_outputs()
        .groupBy("output_name", date_of("ingested_at").alias("load_date"))
        .agg(*aliased_columns(total_rows="count(*)", net_bytes="sum(byte_delta)"))
    )


def record_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed run into a warehouse copy and return the resulting run log."""
    warehouse = _working_copy(spark, data_dir)
    loading.load_changes(warehouse, read_changes(spark, data_dir))
    return warehouse.run_log.read()


def compact_warehouse(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Load the landed runs in batches, compact, and return totals per output and event date."""
    warehouse = _working_copy(spark, data_dir)
    changes = read_changes(spark, data_dir)
    runs = park(
        with_rank(changes.select("run_id").distinct(), keys=[], order=["run_id"]),
        "runs",
    )
    for batch_index in range(num_batches):
        batch_runs = runs.filter(
            f"(rank - 1) * {num_batches} div group_size = {batch_index}"
        )
        loading.load_changes(warehouse, changes.join(batch_runs, "run_id", "semi"))
    merging.compact_warehouse(warehouse)

    # Read the files directly by path and format, as an external consumer would.
    schema = schemas.EDIT.toNullable()
    outputs = {
        name: spark.read.load(
            table.path, table.file_format, schema, **table.options
        ).to(schema)
        for name, table in warehouse.outputs.items()
    }
    return (
        union_with_label("output_name", outputs)
        .groupBy("output_name", date_of("event_timestamp").alias("event_date"))
        .agg(
            *aliased_columns(
                total_rows="count(*)",
                unique_event_ids="count(DISTINCT event_id)",
                net_bytes="sum(byte_delta)",
                last_ingested="max(ingested_at)",
            )
        )
    )


def migrate_edit_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed changes into a copy, add page and user columns, and return both edit tables."""
    warehouse = _working_copy(spark, data_dir)
    changes = read_changes(spark, data_dir)
    columns = migration.PAGE_AND_USER_COLUMNS
    batch = loading.route_batch(changes, integers=list(columns.values()))
    loading.merge_changes(warehouse, batch)
    migration.add_columns(warehouse, batch, columns)
    return warehouse.read_all_edits()


def append_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append landed changes to a warehouse copy and return each table's growth per load date."""
    warehouse = _working_copy(spark, data_dir)

    def read_load_dates() -> DataFrame:
        load_date = date_of("ingested_at").alias("load_date")
        dates = {
            name: table.read().select(load_date)
            for name, table in warehouse.tables.items()
        }
        return union_with_label("table_name", dates)

    before = read_load_dates()
    loading.append_batch(warehouse, loading.route_batch(read_changes(spark, data_dir)))
    return (
        union_with_label("state", {"before": before, "after": read_load_dates()})
        .groupBy("table_name", "load_date")
        .agg(
            *aliased_columns(
                total_rows="count_if(state = 'after')",
                appended_rows="sum(if(state = 'after', 1, -1))",
            )
        )
    )


def dead_letter_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected changes to a new dead-letter table and return them with their delivery ID."""
    routed = route_changes(read_changes(spark, data_dir))
    rejected = checkpoint_rows(dead_letters(routed, "delivery_id"))
    Table(spark, new_scratch_path(spark, "dead-letters"), schemas.DEAD_LETTER).append(
        rejected
    )
    return rejected


def rewrite_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and return copies of both edit tables, keeping the latest record per event."""
    warehouse = _working_copy(spark, data_dir)
    merging.deduplicate(warehouse)
    return warehouse.read_all_edits()


def upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed changes into a deduplicated warehouse copy and return the outcome per ID."""
    warehouse, batch = _prepare_merge(spark, data_dir)
    logs_by_table = {
        name: merging.merge_log(
            warehouse.tables[name].read(), accepted(batch.rows, route=route)
        )
        for route, name in loading.ROUTE_TABLES.items()
    }
    merge_log = checkpoint_rows(union_with_label("table_name", logs_by_table))
    loading.merge_batch(warehouse, batch)
    return merge_log


def merge_by_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed changes into a deduplicated copy and return what changed per event date."""
    warehouse, batch = _prepare_merge(spark, data_dir)
    before = {name: table.version() for name, table in warehouse.edit_tables.items()}
    loading.merge_batch(warehouse, batch)
    return union_with_label(
        "table_name",
        {
            name: merging.changes_by_date(warehouse.tables[name], before[name])
            for name in before
        },
    )


def hourly_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a deduplicated copy, merge landed changes and return the refreshed summary."""
    warehouse, batch = _prepare_merge(spark, data_dir)
    publishing.refresh_hourly_summary(warehouse)
    loading.merge_batch(warehouse, batch)
    return publishing.refresh_hourly_summary(warehouse)


def raw_to_vandalism_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest-risk deletions in the landed changes without loading them."""
    return publishing.vandalism_preview(read_changes(spark, data_dir))


def backfill_missed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missed hours into a warehouse copy and return one row per missed hour."""
    runs = read_table(spark, data_dir, "load_runs")
    return repair.backfill(
        _working_copy(spark, data_dir), runs, read_changes(spark, data_dir)
    )


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archive lines into typed rows, quarantine invalid ones and return each outcome."""
    lines = read_table(spark, data_dir, "archive_lines")
    outcomes = repair.validate_archive_lines(
        lines, new_scratch_path(spark, "archive-lines")
    )
    rejected = outcomes["rejected"].select("line_id", "error")
    return rejected.unionByName(outcomes["accepted"], allowMissingColumns=True)


def archive_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore missing edits from the archive into a warehouse copy and return them."""
    lines = read_table(spark, data_dir, "archive_lines")
    return repair.restore_from_archive(_working_copy(spark, data_dir), lines)


def archive_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count event IDs found only in the archive or only in the tables, per load window."""
    lines = read_table(spark, data_dir, "archive_lines")
    return repair.reconcile_archive(lines, *read_edit_tables(spark, data_dir))


def dlq_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the dead-letter queue and return each payload's new outcome."""
    dlq_records = read_table(spark, data_dir, schemas.DEAD_LETTER_TABLE)
    return repair.replay_dead_letters(dlq_records, new_scratch_path(spark, "replay"))


def analytics_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten full reports and return the size of each."""
    tables = read_stored_tables(spark, data_dir)
    return publishing.publish_analytics(tables, new_scratch_path(spark, "analytics"))


def notebook_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the data quality checks and brief reports, and return which expectations passed."""
    tables = read_stored_tables(spark, data_dir)
    return publishing.publish_notebook(tables, new_scratch_path(spark, "notebook"))


def _working_copy(
    spark: SparkSession, data_dir: str, keep_history: bool = False
) -> Warehouse:
    return Warehouse.create(
        spark, new_scratch_path(spark, "warehouse"), data_dir, keep_history
    )


def _prepare_merge(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, loading.RoutedBatch]:
    warehouse = _working_copy(spark, data_dir, keep_history=True)
    steps = [
        partial(loading.route_batch, read_changes(spark, data_dir)),
        partial(merging.deduplicate, warehouse),
    ]
    return warehouse, run_concurrently(spark, steps)[0]
