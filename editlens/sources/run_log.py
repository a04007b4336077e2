"""Run log that records each load's outcome and change count per route."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline
from pyspark.sql.types import ArrayType, StructType

from editlens import schemas
from editlens.frames import aliased_columns
from editlens.sources.tables import Table

COUNT_COLUMNS = ("human_rows", "bot_rows", "dlq_rows")

# Load statistics for one attempt of a run. The checksum detects replays of the same rows.
_ATTEMPT_SCHEMA = schemas.record(
    window_start=schemas.TIMESTAMP,
    ingested_at=schemas.TIMESTAMP,
    **dict.fromkeys(COUNT_COLUMNS, schemas.INTEGER),
    checksum=schemas.TEXT,
)
_LOAD_STATS_SCHEMA = schemas.record(
    **dict.fromkeys(COUNT_COLUMNS, schemas.INTEGER),
    loaded_tries=ArrayType(_ATTEMPT_SCHEMA),
)


class RunLog:
    """One row per run. Has a scheduler log's columns, so it can be seeded from one and replace it.

    The ``tries`` argument has one row per attempt (``run_id``, ``window_start``, ``ingested_at``),
    with its ``COUNT_COLUMNS`` and a ``checksum`` of its rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark, path, StructType([*schemas.LOAD_RUN, *_LOAD_STATS_SCHEMA])
        )

    def read(self) -> DataFrame:
        """Read the log. Counts are null for runs with no completed load recorded here."""
        return self.table.read().drop("loaded_tries")

    def has_loads(self) -> bool:
        """Return whether any load has been recorded."""
        return self.table.files() != list(self.table.version().originals)

    def unfinished(self, tries: DataFrame) -> DataFrame:
        """Return the attempts that have not been successfully loaded with exactly the same rows."""
        successful_runs_df = self.table.read().filter("state = 'success'")
        loaded_df = successful_runs_df.select("run_id", inline("loaded_tries"))
        return tries.join(loaded_df, loaded_df.columns, "anti")

    def record(self, tries: DataFrame, succeeded: bool) -> None:
        """Record the outcome of loading ``tries``. This operation is idempotent."""
        self.table.replace(self.after(tries, succeeded))

    def after(self, tries: DataFrame, succeeded: bool) -> DataFrame:
        """Return the log with ``tries`` upserted, as ``record`` would write it.

        Existing runs keep their timestamps and attempt count. Row counts cover every attempt ever
        loaded, whether in one load or several.
        """
        updates_df = tries.groupBy("run_id").agg(
            *aliased_columns(
                now=f"sort_array(collect_list(struct({', '.join(_ATTEMPT_SCHEMA.names)})))"
            )
        )
        is_same_attempt = (
            "new.window_start = old.window_start AND new.ingested_at = old.ingested_at"
        )
        previous_attempts = "coalesce(loaded_tries, array())"
        retained_attempts = f"filter({previous_attempts}, old -> NOT exists(now, new -> {is_same_attempt}))"
        is_new = "execution_time IS NULL"
        all_runs_df = self.table.read().join(updates_df, "run_id", "full")
        merged_df = all_runs_df.select(
            "run_id",
            *aliased_columns(
                execution_time=f"if({is_new}, array_min(now.window_start), execution_time)",
                started_at=f"if({is_new}, array_min(now.ingested_at), started_at)",
                tries=f"if({is_new}, array_size(array_distinct(now.ingested_at)), tries)",
                state=f"if(now IS NULL, state, '{'success' if succeeded else 'failed'}')",
                loaded_tries=f"if({succeeded} AND now IS NOT NULL, {retained_attempts} || now, loaded_tries)",
            ),
        )
        totals = {
            name: expr(f"aggregate(loaded_tries.{name}, 0L, (a, b) -> a + b)")
            for name in COUNT_COLUMNS
        }
        return merged_df.withColumns(totals)
