"""Queries that run the paginated source and the archive against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from editlens.functions.json_values import JsonValue
from editlens.operators.changes import accepted, route_changes
from editlens.runtime import new_scratch_path
from editlens.sources import pages
from editlens.sources.archive import Archive
from editlens.sources.datasets import read_changes, read_table


def _get_payload_field(key: str) -> JsonValue:
    return JsonValue.of(f"try_variant_get(payload, '$.{key}', 'variant')")


_RCID = f"{_get_payload_field('rcid').integer} AS rcid"
_TITLE = f"{_get_payload_field('title').text} AS title"
_PAYLOAD = "payload_text AS payload"


def unpack_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change in the valid responses as JSON text, with its id and title."""
    changes_df = pages.unpack_pages(read_table(spark, data_dir, "api_pages"))
    return changes_df.selectExpr(
        "response_id", "position", *pages.RUN_COLUMNS, _RCID, _TITLE, _PAYLOAD
    )


def recent_changes_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes reached by paginating each fetch, and log incomplete fetches."""
    source = pages.RecentChanges(read_table(spark, data_dir, "api_pages"))
    columns = ("* EXCEPT (payload, payload_text)", _RCID, _PAYLOAD)
    changes_df = source.changes(lambda df: df.selectExpr(*columns))
    source.report_cut_short()
    return changes_df


def fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pagination counts and outcome of each fetch."""
    source = pages.RecentChanges(read_table(spark, data_dir, "api_pages"))
    return source.audit().drop(*pages.RUN_COLUMNS)


def ndjson_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the accepted landed changes in a new directory and read them back."""
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    archive.replace_runs(
        accepted(route_changes(read_changes(spark, data_dir)), "run_id")
    )
    return archive.read()
