"""NDJSON archive of all accepted records, partitioned by run date and run name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, translate
from pyspark.sql.types import StructType

from editlens import schemas
from editlens.functions.times import TIME_PATTERN, date_of
from editlens.runtime import checkpoint_with_metrics
from editlens.sources.tables import NO_COMMIT_MARKERS, CommitMarkers, Table

_PARTITION_SCHEMA = schemas.record(ds=schemas.DATE, run_name=schemas.TEXT)

# Commit marker keys for a batch's checksum and the table version that archived it.
_BATCH, _BATCH_VERSION = "batch", "batch_version"


class Archive:
    """Edit archive with one JSON object per line, holding all 17 edit fields including nulls."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            path,
            StructType([*_PARTITION_SCHEMA, *schemas.EDIT]),
            partition_by={name: name for name in _PARTITION_SCHEMA.names},
            file_format="json",
            options={"ignoreNullFields": "false", "timestampNTZFormat": TIME_PATTERN},
        )

    def replace_runs(self, records: DataFrame, checksum: int | None = None) -> None:
        """Overwrite the run partitions covered by ``records``, which must include ``run_id``.

        Load windows of those runs that are absent from ``records`` are preserved. This is a no-op
        if ``checksum`` matches the archive's last write, for example after a restart.
        """
        base = self.table.version()
        if (base.marks.get(_BATCH), base.marks.get(_BATCH_VERSION)) == (
            checksum,
            base.number,
        ):
            return
        markers = (
            {}
            if checksum is None
            else {_BATCH: checksum, _BATCH_VERSION: base.number + 1}
        )
        records = _with_partition_columns(records).select(self.table.schema.names)
        if base.write:
            load_windows, bounds = checkpoint_with_metrics(
                records.select(*_PARTITION_SCHEMA.names, "window_start").distinct(),
                dates="collect_set(string(ds))",
                first="min(run_name)",
                last="max(run_name)",
            )
            retained_records = (
                self.read()
                .filter(col("ds").cast("string").isin(list(bounds["dates"])))
                .filter(col("run_name").between(bounds["first"], bounds["last"]))
                .join(load_windows, _PARTITION_SCHEMA.names, "semi")
                .join(load_windows, load_windows.columns, "anti")
            )
            records = records.unionByName(retained_records)
        self.table.replace_written(records, markers)

    def extend_runs(
        self, records: DataFrame, markers: CommitMarkers = NO_COMMIT_MARKERS
    ) -> None:
        """Append ``records``, which must include ``run_id``, to their run partitions."""
        self.table.append(_with_partition_columns(records), markers)

    def read(self) -> DataFrame:
        """Read the archive as one row per line, with ``ds``, ``run_name`` and the edit columns."""
        # Spark reads an empty-string partition value back as null.
        return self.table.read().fillna("", subset="run_name")

    def lines(self) -> DataFrame:
        """Read the archive's raw lines, for audits that cannot assume they are valid."""
        return read_lines(self.table.spark, *map(self.table.locate, self.table.files()))


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the lines of all NDJSON files under ``paths`` with the ``archive_lines`` schema."""
    return spark.read.text(list(paths), recursiveFileLookup=True).selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_path AS object_name",
        "value AS line",
    )


def _with_partition_columns(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {"ds": date_of("window_start"), "run_name": translate("run_id", ":+", "__")}
    )
