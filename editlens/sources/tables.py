"""Tables stored as plain Parquet or JSON directories, with crash-safe rewrites.

Spark's overwrite mode deletes before it writes, so a job that fails in between loses the table,
and a retried append duplicates rows. Here Spark writes to ``_staging``, a small metadata file in
``_versions`` commits the write, and then the new files are moved in and the replaced ones out.
Interrupted moves are completed the next time the table is opened. The directory therefore holds
exactly the live rows, and any tool can read it.

Only files written by this process are ever deleted. Replaced files from earlier runs are moved to
``_retired``, where the storage's retention policy can expire them.
"""

import json
import posixpath
import re
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, partial
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from editlens.frames import scalar_aggregate
from editlens.runtime import checkpoint_with_metrics, run_concurrently
from editlens.schemas import enforce_schema
from editlens.sources.files import Folder, map_concurrently

# The last committed step of each writer, used to skip replayed steps.
CommitMarkers = Mapping[str, int]
NO_COMMIT_MARKERS: CommitMarkers = MappingProxyType({})

RETIRED_DIR = "_retired"

_STAGING = "_staging"
_VERSIONS = "_versions"
_RECEIPTS = "_receipts"
_FEED = "_feed"
# Manifest of the files that a staged write replaces. It exists until the write is finalized.
_PENDING = "pending"
_VERSION_DIGITS = 10


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table first. No data was lost; retry the job."""


@dataclass(frozen=True)
class Version:
    """A table's version number, latest write id, referenced external files and commit markers."""

    number: int = 0
    write: str = ""
    originals: Sequence[str] = ()
    marks: dict[str, int] = field(default_factory=dict)

    def covers(self, marks: CommitMarkers) -> bool:
        """Return whether this version already includes the write identified by ``marks``."""
        committed = [
            self.marks.get(writer, -1) >= step for writer, step in marks.items()
        ]
        return bool(committed) and all(committed)


def get_file_version(name: str) -> int:
    """Return the version that wrote a file, parsed from its name prefix; 1 for external files."""
    return (
        1
        if _is_external_file(name)
        else int(posixpath.basename(name)[:_VERSION_DIGITS])
    )


@dataclass(frozen=True)
class Table:
    """A typed, single-writer table at ``path``.

    ``partition_by`` maps each partition column to the SQL expression that computes it. As with any
    directory, a DataFrame cannot be used after its files have been replaced. With ``keep_history``,
    even files from this run are retired instead of deleted, until ``reclaim`` is called.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    keep_history: bool = False

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table with the schema and layout that it was last written with."""
        metadata = _read_version_file(Folder(spark, path))
        if metadata is None:
            raise FileNotFoundError(f"no table at {path}")
        return cls(
            spark, path, StructType.fromJson(metadata["schema"]), **metadata["layout"]
        )

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        folder = Folder(spark, path)
        return not folder.is_file() and folder.exists(_VERSIONS)

    def as_stored(self) -> "Table":
        """Return this table with its stored schema, including any columns added by migrations."""
        metadata = _read_version_file(self._folder)
        return (
            replace(self, schema=StructType.fromJson(metadata["schema"]))
            if metadata
            else self
        )

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def version(self) -> Version:
        """Return the current version (0 before the first write), finalizing any pending commit."""
        metadata = _read_version_file(self._folder)
        version = Version(**metadata["version"]) if metadata else Version()
        if pending := self._folder.read_text(f"{_STAGING}/{version.write}/{_PENDING}"):
            self._settle(version, json.loads(pending))
        return version

    def files(self) -> list[str]:
        """List the URIs of external files, then the relative paths of the table's own files."""
        return [*self.version().originals, *self._folder.matching(self._data_files)]

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each of the table's own data files."""
        return self._folder.sizes(self._data_files)

    def partitions(self) -> set[str]:
        """Return the non-empty partitions, such as ``event_date=2026-01-05``."""
        return {
            posixpath.dirname(name)
            for name in self.files()
            if not _is_external_file(name)
        }

    def retired_since(self, version_number: int) -> list[str]:
        """List the files of a version that were later replaced but are still retained."""
        retired = self._folder.matching(f"{RETIRED_DIR}/*/*.{self.file_format}.retired")
        return [
            name
            for name in retired
            if get_file_version(name) <= version_number < int(name.split("/")[1])
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions."""
        names = self._files_in(partitions)
        if partitions is None and names and not _is_external_file(names[0]):
            return self._scan([self.path])
        return self.read_files(names)

    def read_files(self, names: Iterable[str]) -> DataFrame:
        """Read the given files, as listed by ``files`` or ``retired_since``."""
        if paths := [self.locate(name) for name in sorted(names)]:
            return self._scan(paths)
        nulls = [
            lit(None).cast(column.dataType).alias(column.name) for column in self.schema
        ]
        return self.spark.range(1).select(*nulls).limit(0)

    def locate(self, name: str) -> str:
        """Return the full path of an entry in ``files``."""
        return name if _is_external_file(name) else posixpath.join(self.path, name)

    def create(self, source_paths: Iterable[str] = ()) -> None:
        """Create the table if missing, either empty or as a shallow clone of files or directories.

        The clone copies no data: it references the source files and never modifies them. Until the
        table is rewritten, they must stay in place, and other tools will not see their rows in it.
        """
        if self.version().number:
            return
        sources = [Folder(self.spark, path) for path in source_paths]
        if missing := [source.address for source in sources if not source.exists()]:
            raise FileNotFoundError(", ".join(missing))
        self._publish(Version(1, originals=[source.address for source in sources]))

    def append(
        self,
        rows: DataFrame,
        marks: CommitMarkers = NO_COMMIT_MARKERS,
        once_per: Sequence[str] = (),
    ) -> None:
        """Append rows, unless these ``marks`` have already been committed.

        The ``once_per`` columns form an idempotency key and need not be in the table schema. Keys
        are stored in the same commit, and rows whose key is already stored are skipped. List a time
        column first: it limits which stored keys are read.
        """
        base = self.version()
        if base.covers(marks):
            return
        if once_per and self._folder.exists(_RECEIPTS):
            key_reader = self.spark.read.schema(rows.select(*once_per).schema)
            stored_keys_df = key_reader.parquet(
                posixpath.join(self.path, _RECEIPTS, "*")
            )
            recent_keys_df = stored_keys_df.filter(
                col(once_per[0]) >= scalar_aggregate(rows, f"min({once_per[0]})")
            )
            rows, metrics = checkpoint_with_metrics(
                rows.join(recent_keys_df, list(once_per), "anti"), n="count(*)"
            )
            if not metrics["n"]:
                return
        sidecars = {_RECEIPTS: rows.select(*once_per).distinct()} if once_per else {}
        self._commit(
            base, self.gathered(rows), [], marks, sidecars | self._for_feed(base, rows)
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        marks: CommitMarkers = NO_COMMIT_MARKERS,
        base: Version | None = None,
    ) -> None:
        """Overwrite all or some partitions with ``rows``, which may be derived from this table.

        Pass the version they were derived from as ``base`` to fail if the table has changed since.
        ``marks`` are recorded but not checked.
        """
        base = base or self.version()
        self._commit(base, self.gathered(rows), self._files_in(partitions), marks, {})

    def replace_written(
        self, rows: DataFrame, marks: CommitMarkers = NO_COMMIT_MARKERS
    ) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._commit(self.version(), self.gathered(rows), None, marks, {})

    def replace_files(
        self,
        base: Version,
        names: Collection[str],
        prepared_df: DataFrame,
        marks: CommitMarkers = NO_COMMIT_MARKERS,
        news: DataFrame | None = None,
    ) -> None:
        """Replace files with rows from ``filed`` or ``gathered``; append ``news`` to the feed."""
        self._commit(base, prepared_df, names, marks, self._for_feed(base, news))

    def filed(self, rows: DataFrame) -> DataFrame:
        """Enforce the table schema and add the partition columns."""
        partition_columns = {
            name: F.expr(expr) for name, expr in self.partition_by.items()
        }
        return enforce_schema(rows, self.schema).withColumns(partition_columns)

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Apply ``filed``, then rebalance to avoid small files and split skewed partitions."""
        prepared_df = self.filed(rows)
        return (
            prepared_df.hint("rebalance", *self.partition_by)
            if self.partition_by
            else prepared_df
        )

    def feed(self) -> str:
        """Return the glob of the streaming feed: an initial snapshot, then each write's new rows.

        Rewrites do not appear in the feed. The feed is disabled until the first call, which
        commits the snapshot and therefore counts as a write.
        """
        base = self.version()
        if _FEED not in base.marks:
            self._commit(base, None, [], {_FEED: base.number}, {_FEED: self.read()})
        return posixpath.join(self.path, _FEED, "*")

    def reclaim(self) -> list[str]:
        """Delete the retired files written by this run, and return those from earlier runs."""
        retired = self._folder.matching(f"{RETIRED_DIR}/*/*")
        earlier_run_files = [name for name in retired if not self._folder.is_own(name)]
        for name in set(retired).difference(earlier_run_files):
            self._folder.delete_own(name)
        return [self.locate(name) for name in earlier_run_files]

    @property
    def _levels(self) -> list[str]:
        return [f"{name}=*" for name in self.partition_by]

    @property
    def _data_files(self) -> str:
        return posixpath.join(*self._levels, f"{'[0-9]' * _VERSION_DIGITS}-*")

    def _files_in(self, partitions: Collection[str] | None) -> list[str]:
        if partitions is None:
            return self.files()
        return [name for name in self.files() if posixpath.dirname(name) in partitions]

    def _for_feed(self, base: Version, rows: DataFrame | None) -> dict[str, DataFrame]:
        should_write_feed = _FEED in base.marks and rows is not None
        return {_FEED: enforce_schema(rows, self.schema)} if should_write_feed else {}

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        if self.partition_by.keys() & self.schema.names:
            reader = reader.option("basePath", self.path)
        rows = reader.load(paths, **self.options)
        return rows.select(*(f"`{name}`" for name in self.schema.names))

    def _commit(
        self,
        base: Version,
        prepared_df: DataFrame | None,
        replaced_files: Collection[str] | None,
        marks: CommitMarkers,
        sidecars: Mapping[str, DataFrame],
    ) -> None:
        """Commit rows and sidecars, replacing the given files (if ``None``, written partitions)."""
        write_id = f"{base.number + 1:0{_VERSION_DIGITS}d}-{uuid.uuid4().hex}"
        staging_dir = f"{_STAGING}/{write_id}"
        self._folder.note_made([staging_dir])
        writes = [
            partial(self._stage_beside, staging_dir, name, rows)
            for name, rows in sidecars.items()
        ]
        if prepared_df is not None:
            writes.append(partial(self._stage_rows, staging_dir, prepared_df))
        *_, written_partitions = run_concurrently(self.spark, writes)
        if self.version().number != base.number:
            raise ConcurrentWriteError(f"{self.path} was changed by another job")

        replaced_files = set(
            self._files_in(written_partitions)
            if replaced_files is None
            else replaced_files
        )
        managed_files = sorted(replaced_files.difference(base.originals))
        self._folder.write_text(f"{staging_dir}/{_PENDING}", json.dumps(managed_files))
        external_files = [uri for uri in base.originals if uri not in replaced_files]
        version = Version(
            base.number + 1, write_id, external_files, {**base.marks, **marks}
        )
        self._publish(version)
        self._settle(version, managed_files)
        self._tidy(version, _get_parent_folders(managed_files))

    def _stage_rows(self, staging_dir: str, prepared_df: DataFrame) -> set[str]:
        """Write rows to the staging directory and return the partitions written."""
        writer = prepared_df.write.format(self.file_format).partitionBy(
            *self.partition_by
        )
        writer.save(posixpath.join(self.path, staging_dir, "rows"), **self.options)
        partition_dirs = self._folder.matching(
            posixpath.join(staging_dir, "rows", *self._levels)
        )
        return {
            name.removeprefix(f"{staging_dir}/rows").lstrip("/")
            for name in partition_dirs
        }

    def _stage_beside(self, staging_dir: str, name: str, rows: DataFrame) -> None:
        rows.write.parquet(posixpath.join(self.path, staging_dir, name))

    def _publish(self, version: Version) -> None:
        layout = {
            "partition_by": dict(self.partition_by),
            "file_format": self.file_format,
            "options": dict(self.options),
        }
        metadata = {
            "version": asdict(version),
            "layout": layout,
            "schema": self.schema.jsonValue(),
        }
        try:
            name = f"{_VERSIONS}/{version.number:0{_VERSION_DIGITS}d}.version"
            self._folder.publish_text(name, json.dumps(metadata, indent=1))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} was changed by another job"
            ) from error

    def _settle(self, version: Version, replaced_files: Iterable[str]) -> None:
        """Finalize a commit by moving staged files into place and retiring the replaced ones.

        File names are never reused, so this is idempotent and safe for jobs to run concurrently.
        """
        folder = self._folder
        staging_dir = f"{_STAGING}/{version.write}"
        version_prefix = version.write[:_VERSION_DIGITS]

        # Give sidecar files a different extension so that no tool mistakes them for table data.
        moves = {
            name: f"{name.removeprefix(f'{staging_dir}/')}.beside"
            for name in folder.matching(f"{staging_dir}/_*/part-*")
        }
        for name in folder.matching(
            posixpath.join(staging_dir, "rows", *self._levels, "part-*")
        ):
            partition, file = posixpath.split(name.removeprefix(f"{staging_dir}/rows/"))
            # A Spark task uses the same file name in every partition, so make the names unique.
            unique_name = (
                f"{uuid.uuid5(uuid.NAMESPACE_URL, name).hex}.{file.partition('.')[2]}"
            )
            moves[name] = posixpath.join(partition, f"{version_prefix}-{unique_name}")
        if folder.is_own(staging_dir):
            new_dirs = [
                name
                for name in _get_parent_folders(moves.values())
                if not folder.exists(name)
            ]
            folder.note_made([*moves.values(), *new_dirs])
        map_concurrently(folder.move, moves, moves.values())
        map_concurrently(
            partial(self._retire, version, is_kept=self.keep_history), replaced_files
        )
        folder.move(f"{staging_dir}/{_PENDING}", f"{staging_dir}/done")

    def _tidy(self, version: Version, affected_dirs: Iterable[str]) -> None:
        """Clean up empty directories, old version files, and finished or abandoned staging data."""
        for name in affected_dirs:
            if not self._folder.matching(f"{name}/*"):
                self._retire(version, name)
        for name in self._folder.matching(f"{_VERSIONS}/*.version"):
            if get_file_version(name) < version.number:
                self._retire(version, name)
        for name in self._folder.matching(f"{_STAGING}/*"):
            if get_file_version(name) <= version.number:
                self._retire(version, name)

    def _retire(self, version: Version, name: str, is_kept: bool = False) -> None:
        if self._folder.is_own(name) and not is_kept:
            self._folder.delete_own(name, with_content=name.startswith(_STAGING))
        else:
            retired_name = posixpath.basename(name)
            retired_name = (
                name.replace("/", ",") if "=" in retired_name else retired_name
            )
            self._folder.move(
                name,
                f"{RETIRED_DIR}/{version.write[:_VERSION_DIGITS]}/{retired_name}.retired",
            )


def save_result(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, path, rows.schema.toNullable())
    table.replace(rows)
    return table.read()


def save_results(
    results: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Run ``save_result`` concurrently, writing each result under its name in ``output_dir``."""
    writes = [
        partial(save_result, rows, posixpath.join(output_dir, name))
        for name, rows in results.items()
    ]
    spark = next(iter(results.values())).sparkSession
    return dict(zip(results, run_concurrently(spark, writes)))


def _is_external_file(name: str) -> bool:
    """Return whether ``name`` has a URI scheme, which identifies an external file."""
    return bool(re.match(r"[\w+.-]+:/", name))


def _get_parent_folders(names: Iterable[str]) -> list[str]:
    """Return all ancestor directories of the given files, children before parents."""
    paths = {
        name[: slash.start()] for name in names for slash in re.finditer("/", name)
    }
    return sorted(paths, reverse=True)


def _read_version_file(folder: Folder) -> dict | None:
    # Retry because a concurrent writer may retire the file between listing and reading it.
    while names := folder.matching(f"{_VERSIONS}/*.version"):
        if (text := folder.read_text(names[-1])) is not None:
            return json.loads(text)
    return None
