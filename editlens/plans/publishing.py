"""Jobs that publish sets of reports and incrementally refresh the hourly edit summary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from editlens import schemas
from editlens.frames import union_by_editor_type, aliased_columns, union_with_label
from editlens.functions.times import hour_of
from editlens.operators.changes import HUMAN, accepted, route_changes
from editlens.operators.dedup import latest_per_event
from editlens.reports import (
    activity,
    articles,
    editors,
    ingestion,
    quality,
    vandalism,
    volume,
)
from editlens.runtime import repartition_if_small
from editlens.sources.datasets import StoredTables
from editlens.sources.tables import Table, save_results, get_file_version
from editlens.sources.warehouse import Warehouse

# The predicate that every row of each data quality report satisfies when the tables are healthy.
EXPECTATIONS = {
    "table_health": f"table_name <> '{schemas.DEAD_LETTER_TABLE}' OR total_rows = 0",
    "null_profile": " AND ".join(f"{count} = 0" for count in quality.NULL_CHECKS),
    "duplicate_rate": "duplicate_rows = 0",
}

HOURLY_SUMMARY = schemas.record(
    required=("editor_type", "hour_bucket"),
    editor_type=schemas.TEXT,
    hour_bucket=schemas.TIMESTAMP,
    total_edits=schemas.INTEGER,
    minor_edits=schemas.INTEGER,
    total_churn=schemas.INTEGER,
    previous_edits=schemas.INTEGER,
)


def analytics_reports(tables: StoredTables) -> dict[str, DataFrame]:
    """Build the full set of ten reports for operators and analysts."""
    edits, bot_edits, dead_letters = tables
    return {
        "table_health": quality.table_health(tables),
        "hourly_ingestion": ingestion.hourly_ingestion(edits),
        "editor_segments": editors.editor_segments(edits),
        "edit_wars": articles.edit_wars(edits),
        "vandalism_risk": vandalism.vandalism_risk(edits),
        "bot_vs_human": activity.bot_vs_human(edits, bot_edits),
        "namespace_breakdown": activity.namespace_breakdown(edits),
        "dedup_audit": quality.dedup_audit(edits, bot_edits),
        "rolling_volume": volume.rolling_volume(edits),
        "dlq_errors": quality.dlq_errors(dead_letters),
    }


def notebook_reports(tables: StoredTables) -> dict[str, DataFrame]:
    """Build three data quality checks and seven reports short enough to read in a notebook."""
    edits, bot_edits, _ = tables
    return {
        "table_health": quality.table_health(tables),
        "null_profile": quality.null_profile(edits),
        "duplicate_rate": quality.duplicate_rate(edits, bot_edits),
        "bot_vs_human_brief": activity.bot_vs_human_brief(edits, bot_edits),
        "top_articles": articles.top_articles(edits),
        "editor_segments_brief": editors.editor_segments_brief(edits),
        "vandalism_risk_brief": vandalism.vandalism_risk_brief(edits),
        "hourly_ingestion_brief": ingestion.hourly_ingestion_brief(edits),
        "namespace_breakdown_brief": activity.namespace_breakdown_brief(edits),
        "headline_summary": activity.headline_summary(edits),
    }


def publish_analytics(tables: StoredTables, output: str) -> DataFrame:
    """Publish ``analytics_reports`` under ``output`` and return the saved row and column counts."""
    sizes = {
        name: result.selectExpr(
            "count(*) AS row_count", f"{len(result.columns)}L AS column_count"
        )
        for name, result in save_results(analytics_reports(tables), output).items()
    }
    return union_with_label("report", sizes)


def publish_notebook(tables: StoredTables, output: str) -> DataFrame:
    """Publish ``notebook_reports`` under ``output`` and check them against ``EXPECTATIONS``.

    A failed expectation is reported in ``passed`` and does not stop the job.
    """
    checks = {
        name: f"bool_and({predicate})" for name, predicate in EXPECTATIONS.items()
    }
    outcomes = {
        name: result.select(
            *aliased_columns(
                row_count="count(*)", passed=checks.get(name, "CAST(NULL AS BOOLEAN)")
            )
        )
        for name, result in save_results(notebook_reports(tables), output).items()
    }
    return union_with_label("report", outcomes)


def vandalism_preview(changes: DataFrame, limit: int | None = 50) -> DataFrame:
    """Return the vandalism report that loading ``changes`` into empty tables would produce.

    Deduplication runs before scoring, so a later harmless record supersedes a suspicious one.
    Such a pair is ordered by ``byte_delta`` or an earlier tie-breaker, so the columns after it are
    only shuffled for deletions. Derived columns cannot break ties and are dropped.
    """
    records = accepted(route_changes(repartition_if_small(changes)), route=HUMAN)
    records = records.drop("wiki", "server_name", "normalized_title", "publisher_ts")
    is_deletion = col("byte_delta") < -vandalism.DELETION_BYTES
    details = {
        c: when(is_deletion, col(c)) for c in ("is_minor", "comment", "event_timestamp")
    }
    return vandalism.vandalism_risk(
        latest_per_event(records.withColumns(details)), limit=limit
    )


def refresh_hourly_summary(warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh the warehouse's ``hourly_summary`` from the edit tables and return it.

    The summary tracks which table versions it reflects. Rows in newer files are added to its totals
    and rows in files replaced since then are subtracted, so late and moved events correct their
    hours without a scan of other files. ``previous_edits`` is an hour's count before the refresh.
    Falls back to a full refresh if the replaced files are no longer retained.
    """
    summary = Table(warehouse.spark, warehouse.folder("hourly_summary"), HOURLY_SUMMARY)
    base = summary.version()
    tables = warehouse.edit_tables
    markers, deltas, full_refresh = {}, [], False
    for name, table in tables.items():
        last_version, files = base.marks.get(name, 0), table.files()
        markers |= {name: table.version().number, f"{name} files": len(files)}
        added = [f for f in files if get_file_version(f) > last_version]
        removed = table.retired_since(last_version)
        full_refresh |= len(files) - len(added) + len(removed) != base.marks.get(
            f"{name} files", 0
        )
        deltas.append(
            _read_with_sign(table, added, 1).unionByName(
                _read_with_sign(table, removed, -1)
            )
        )
    if full_refresh:
        deltas = [_read_with_sign(table, table.files(), 1) for table in tables.values()]

    group_keys = ["editor_type", "hour_bucket"]
    stored = summary.read().withColumn("previous_edits", col("total_edits"))
    baseline = stored.select(*group_keys, "previous_edits") if full_refresh else stored
    refreshed = (
        baseline.unionByName(_hourly_deltas(*deltas), allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in HOURLY_SUMMARY.names
                if name not in group_keys
            )
        )
        .filter("total_edits > 0")
    )
    summary.replace(refreshed, marks=markers, base=base)
    return summary.read()


def _read_with_sign(table: Table, files: list[str], sign: int) -> DataFrame:
    return table.read_files(files).select(*schemas.EDIT.names, lit(sign).alias("sign"))


def _hourly_deltas(human_edits: DataFrame, bot_edits: DataFrame) -> DataFrame:
    """Return each edit's contribution to its hourly totals, weighted by its ``sign`` (1 or -1)."""
    timestamped = union_by_editor_type(human_edits, bot_edits).filter(
        "event_timestamp IS NOT NULL"
    )
    return timestamped.select(
        "editor_type",
        *aliased_columns(
            hour_bucket=hour_of("event_timestamp"),
            total_edits="sign",
            minor_edits="if(is_minor, sign, 0)",
            total_churn="sign * coalesce(abs(byte_delta), 0)",
            previous_edits="0",
        ),
    )
