"""Schema migration: add fields the load drops to the edit tables, backfilled from raw changes."""

import posixpath
from collections.abc import Collection, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import StructType

from editlens import schemas
from editlens.frames import aliased_columns
from editlens.operators.changes import route_changes
from editlens.operators.dedup import has_real_id
from editlens.plans.loading import ROUTE_TABLES, RoutedBatch
from editlens.plans.merging import rewrite_marks
from editlens.runtime import materialize_with_metrics, run_concurrently
from editlens.sources.tables import Table
from editlens.sources.warehouse import Warehouse

# Suggested columns to add, each mapped to its JSON key in the change payload.
PAGE_AND_USER_COLUMNS = {
    "page_id": "pageid",
    "parent_revision_id": "old_revid",
    "user_id": "userid",
    "page_size": "newlen",
}

# Identifies a chunk of a file's rows. Used as a salt to spread skewed ids across tasks.
_ROW_CHUNK_ID = "xxhash64(_metadata.file_path, _metadata.row_index div 10000)"


def add_columns(
    warehouse: Warehouse, changes: DataFrame | RoutedBatch, columns: Mapping[str, str]
) -> None:
    """Add the integer ``columns`` to both edit tables, backfilling each from its mapped JSON key.

    A row's source is the latest delivery with the same id that is routed to its table. The value is
    null unless the key holds a JSON integer. Rows without a source or a valid id keep their current
    value, initially null. Later loads write nulls to these columns, so rerun this job to backfill
    them. Each table is updated atomically, and the job is idempotent.

    To reuse a merge's parsed JSON, pass a ``route_batch`` built with these keys as ``integers``.
    """
    if conflicts := {name.lower() for name in columns} & {
        *schemas.EDIT.names,
        "event_date",
    }:
        raise schemas.SchemaError(
            f"the tables have these columns already: {sorted(conflicts)}"
        )
    if isinstance(changes, RoutedBatch):
        routed = changes.rows
    else:
        routed = route_changes(changes, integers=list(dict.fromkeys(columns.values())))
    sources, id_bounds = materialize_with_metrics(
        routed.filter(has_real_id() & col("error").isNull())
        .groupBy("route", "event_id")
        .agg(
            *aliased_columns(
                _source="max(struct(ingested_at, delivery_id, integers)).integers"
            )
        ),
        "sources",
        first="min(event_id)",
        last="max(event_id)",
    )
    # Ids increase over time, so Parquet min/max statistics can skip most files of a long history.
    in_range = col("event_id").between(id_bounds["first"], id_bounds["last"])
    tables = warehouse.edit_tables
    steps = [
        partial(
            _rewrite_with_columns,
            tables[name],
            sources.filter(col("route") == route),
            in_range,
            columns,
        )
        for route, name in ROUTE_TABLES.items()
    ]
    run_concurrently(warehouse.spark, steps)


def _rewrite_with_columns(
    table: Table, sources: DataFrame, in_range: Column, columns: Mapping[str, str]
) -> None:
    """Rewrite all files with the new columns. Unmatched files stay by date and skip the shuffle."""
    new_fields = {
        name: schemas.INTEGER for name in columns if name not in table.schema.names
    }
    target = replace(
        table, schema=StructType([*table.schema, *schemas.record(**new_fields)])
    )
    base, source = target.version(), col("_source")
    backfill_exprs = {
        name: when(source.isNull(), col(name)).otherwise(source[key])
        for name, key in columns.items()
    }
    files = target.files()
    markers = rewrite_marks(target, base)
    if not files:
        target.replace(target.read(), marks=markers, base=base)
        return

    partition_keys = [*target.partition_by, "event_id", "_stretch"]
    locations = (
        _read_with_location(target, files)
        .filter(in_range)
        .select(*partition_keys, "_file")
    )
    updates, metrics = materialize_with_metrics(
        locations.join(sources.drop("route"), "event_id"),
        "offers",
        files="collect_set(_file)",
    )
    matched_names = set(metrics["files"])
    touched_files = {
        *base.originals,
        *(f for f in files if posixpath.basename(f) in matched_names),
    }
    output = target.filed(target.read_files(set(files) - touched_files))
    if touched_files:
        # Union and window need one shuffle; a join would shuffle by id, then by date for the write.
        backfilled = (
            _read_with_location(target, touched_files)
            .withColumn("_is_stored", lit(True))
            .unionByName(updates, allowMissingColumns=True)
            .repartitionByRange(*partition_keys)
            .withColumn(
                "_source", F.max(source).over(Window.partitionBy(*partition_keys))
            )
            .filter("_is_stored")
            .withColumns(backfill_exprs)
        )
        output = target.filed(backfilled).unionByName(output)
    target.replace_files(base, files, output, markers)


def _read_with_location(table: Table, files: Collection[str]) -> DataFrame:
    """Read ``files`` (at least one), adding the partition columns, ``_file`` and ``_stretch``."""
    exprs = {
        **table.partition_by,
        "_file": "_metadata.file_name",
        "_stretch": _ROW_CHUNK_ID,
    }
    return table.read_files(files).withColumns(
        {name: expr(sql) for name, sql in exprs.items()}
    )
