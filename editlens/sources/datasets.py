"""Batch and streaming readers for plain Parquet inputs with declared schemas.

A data directory stores each input as ``NAME.parquet``, either a single file or a directory of
files. A warehouse can also be used as a data directory, so every report runs on both.
"""

import posixpath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from editlens import schemas
from editlens.sources.files import Folder
from editlens.sources.tables import Table


class StoredTables(NamedTuple):
    """A snapshot of the human, bot and dead-letter tables."""

    edits: DataFrame
    bot_edits: DataFrame
    dead_letters: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            schemas.HUMAN_TABLE: self.edits,
            schemas.BOT_TABLE: self.bot_edits,
            schemas.DEAD_LETTER_TABLE: self.dead_letters,
        }


def find_parquet_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return an input's plain Parquet path, or ``None`` if it does not exist."""
    path = posixpath.join(data_dir, f"{name}.parquet")
    return path if Folder(spark, path).exists() else None


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an input exists, either as plain Parquet or as a warehouse table."""
    return bool(find_parquet_path(spark, data_dir, name)) or Folder(
        spark, data_dir
    ).exists(name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input listed in ``schemas.BY_TABLE``, selecting only its declared columns."""
    schema = schemas.BY_TABLE[name]
    if path := find_parquet_path(spark, data_dir, name):
        return read_files(spark, schema, path)
    return Table.open(spark, posixpath.join(data_dir, name)).read().select(schema.names)


def read_files(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read the Parquet files at ``paths`` with the given schema."""
    return spark.read.schema(schema).parquet(*paths)


def read_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the human edits from a data directory."""
    return read_table(spark, data_dir, schemas.HUMAN_TABLE)


def read_edit_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the human and bot edits from a data directory."""
    return read_edits(spark, data_dir), read_table(spark, data_dir, schemas.BOT_TABLE)


def read_stored_tables(spark: SparkSession, data_dir: str) -> StoredTables:
    """Read the human, bot and dead-letter tables from a data directory."""
    dead_letters = read_table(spark, data_dir, schemas.DEAD_LETTER_TABLE)
    return StoredTables(*read_edit_tables(spark, data_dir), dead_letters)


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw changes from a data directory."""
    return read_table(spark, data_dir, "raw_changes")


def stream_files(
    spark: SparkSession, schema: StructType, path: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the Parquet files at ``path`` as they arrive, processing any backlog in micro-batches.

    A job-managed table is streamed from its feed so that rewritten rows are not reprocessed.
    """
    if Table.exists(spark, path):
        path = Table.open(spark, path).feed()
    elif Folder(spark, path).is_file():
        # Spark streams only from directories and globs, so pass a single file as a glob pattern.
        path = posixpath.join(
            posixpath.dirname(path), f"{{{posixpath.basename(path)}}}"
        )
    reader = spark.readStream.schema(schema.toNullable())
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input from a data directory as a stream."""
    path = find_parquet_path(spark, data_dir, name) or posixpath.join(data_dir, name)
    return stream_files(spark, schemas.BY_TABLE[name], path)
