"""The warehouse that loads write to: two edit tables, dead letters, the archive and logs."""

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from editlens import schemas
from editlens.frames import union_with_label
from editlens.functions.times import date_of
from editlens.sources.archive import Archive
from editlens.sources.datasets import StoredTables, has_table, find_parquet_path
from editlens.sources.run_log import RunLog
from editlens.sources.tables import Table


def edit_table(spark: SparkSession, path: str, keep_history: bool = False) -> Table:
    """Return an edit table partitioned by event date."""
    partition_by = {"event_date": "CAST(event_timestamp AS DATE)"}
    return Table(
        spark, path, schemas.EDIT, partition_by, keep_history=keep_history
    ).as_stored()


def edits_between(table: Table, start_date: date, end_date: date) -> DataFrame:
    """Read edits from ``start_date`` to ``end_date`` inclusive, pruning other date partitions."""
    external_files = table.version().originals
    selected_files = [
        name
        for name in table.files()
        if name in external_files
        or f"event_date={start_date}"
        <= posixpath.dirname(name)
        <= f"event_date={end_date}"
    ]
    return table.read_files(selected_files).filter(
        date_of("event_timestamp").between(start_date, end_date)
    )


class Warehouse:
    """The tables under one root directory. ``keep_history`` applies to the two edit tables."""

    def __init__(self, spark: SparkSession, path: str, keep_history: bool = False):
        self.spark = spark
        self.path = path
        self._keep_history = keep_history
        self.dead_letters = Table(
            spark, self.folder(schemas.DEAD_LETTER_TABLE), schemas.DEAD_LETTER
        )
        self.archive = Archive(spark, self.folder("archive"))
        self.run_log = RunLog(spark, self.folder(schemas.RUN_TABLE))

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        copy_of: str | None = None,
        keep_history: bool = False,
    ) -> "Warehouse":
        """Create any missing tables, either empty or cloned from a data directory.

        The run log is also cloned if the data directory has one.
        """
        warehouse = cls(spark, path, keep_history)
        for name, table in warehouse.tables.items():
            _initialize_table(table, copy_of, name)
        warehouse.archive.table.create()
        has_log = copy_of and has_table(spark, copy_of, schemas.RUN_TABLE)
        _initialize_table(
            warehouse.run_log.table, copy_of if has_log else None, schemas.RUN_TABLE
        )
        return warehouse

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Warehouse":
        """Open a warehouse. Raise if it is missing, so a mistyped path is not treated as empty."""
        warehouse = cls(spark, path)
        if not all(table.version().number for table in warehouse.tables.values()):
            raise FileNotFoundError(f"no warehouse at {path}")
        return warehouse

    @property
    def edits(self) -> Table:
        return edit_table(
            self.spark, self.folder(schemas.HUMAN_TABLE), self._keep_history
        )

    @property
    def bot_edits(self) -> Table:
        return edit_table(
            self.spark, self.folder(schemas.BOT_TABLE), self._keep_history
        )

    @property
    def edit_tables(self) -> dict[str, Table]:
        return {schemas.HUMAN_TABLE: self.edits, schemas.BOT_TABLE: self.bot_edits}

    @property
    def tables(self) -> dict[str, Table]:
        return {**self.edit_tables, schemas.DEAD_LETTER_TABLE: self.dead_letters}

    @property
    def outputs(self) -> dict[str, Table]:
        """Both edit tables, the dead-letter table and the archive."""
        return {**self.tables, "archive": self.archive.table}

    def folder(self, name: str) -> str:
        return posixpath.join(self.path, name)

    def read(self) -> StoredTables:
        """Read the current contents of both edit tables and the dead-letter table."""
        return StoredTables(
            self.edits.read(), self.bot_edits.read(), self.dead_letters.read()
        )

    def read_all_edits(self) -> DataFrame:
        """Union both edit tables, labeling each row with its ``table_name``."""
        return union_with_label(
            "table_name",
            {name: table.read() for name, table in self.edit_tables.items()},
        )

    def read_all_outputs(self) -> DataFrame:
        """Union all ``outputs`` using the edit schema. Most columns are null for dead letters."""
        common_schema = schemas.EDIT.toNullable()
        return union_with_label(
            "output_name",
            {
                name: table.read().to(common_schema)
                for name, table in self.outputs.items()
            },
        )


def _initialize_table(table: Table, data_dir: str | None, name: str) -> None:
    """Create the table if missing, either empty or cloned from ``data_dir``.

    Plain Parquet inputs are referenced in place. Rows from another warehouse are copied, because
    it may move its files.
    """
    if data_dir is None:
        table.create()
    elif path := find_parquet_path(table.spark, data_dir, name):
        table.create([path])
    elif not table.version().number:
        source = Table.open(table.spark, posixpath.join(data_dir, name))
        Table(table.spark, table.path, source.schema, table.partition_by).replace(
            source.read()
        )
