"""Load, audit and analyse wiki edit events with Spark."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from editlens import schemas
from editlens.catalogue import QUERIES
from editlens.functions.times import HOUR
from editlens.operators.changes import DEFAULT_SITE, Site
from editlens.plans import loading, merging, migration, publishing, repair
from editlens.reports.adhoc import run_sql
from editlens.runtime import build_session
from editlens.sources.archive import read_lines
from editlens.sources.datasets import read_files, read_stored_tables, stream_files
from editlens.sources.pages import MAX_PAGES
from editlens.sources.tables import Table, save_result
from editlens.sources.warehouse import Warehouse
from editlens.streaming import loading as streamed_loading
from editlens.streaming import monitors, sessions

# Maps each stream name to its start function and input schemas.
STREAMS = {
    "load": (streamed_loading.load_page_stream, [schemas.PAGE]),
    "latest": (streamed_loading.keep_latest, [schemas.EDIT]),
    "routes": (monitors.monitor_routes, [schemas.RAW_CHANGE]),
    "alerts": (monitors.raise_vandalism_alerts, [schemas.RAW_CHANGE]),
    "hourly-volume": (monitors.monitor_hourly_volume, [schemas.EDIT, schemas.EDIT]),
    "rolling-volume": (monitors.monitor_rolling_volume, [schemas.EDIT]),
    "edit-wars": (monitors.monitor_edit_wars, [schemas.EDIT]),
    "sessions": (sessions.track_sessions, [schemas.EDIT]),
}

REPORT_SETS = {
    "analytics": publishing.publish_analytics,
    "notebook": publishing.publish_notebook,
}

ARGUMENTS = {
    "warehouse": {"help": "folder of the tables and the archive"},
    "data": {"help": "a warehouse, or a folder of NAME.parquet inputs"},
    "changes": {"help": "Parquet files of landed changes"},
    "pages": {"help": "Parquet files of saved responses"},
    "runs": {
        "nargs": "?",
        "help": "Parquet files of a run log; the warehouse's own by default",
    },
    "columns": {
        "nargs": "+",
        "metavar": "COLUMN=KEY",
        "help": "new column and its JSON key",
    },
    "endpoint": {"help": "URL of the wiki's API"},
    "output": {"help": "folder to write to"},
    "table": {"help": "folder of a table that a job has written"},
    "folder": {"help": "a warehouse, or the folder of one table"},
    "statement": {"help": "Spark SQL over wiki_edits, wiki_bot_edits and wiki_dlq"},
    "query": {"choices": QUERIES, "metavar": "query", "help": "see the list command"},
    "reports": {"choices": REPORT_SETS},
    "stream": {"choices": STREAMS},
    "inputs": {
        "nargs": "+",
        "help": "table or folder of Parquet files; human then bot if two",
    },
    "--copy-of": {"help": "data folder whose three tables to start from"},
    "--hour": {
        "action": "append",
        "type": datetime.fromisoformat,
        "help": "UTC; repeatable",
    },
    "--unloaded": {
        "metavar": "RUNS",
        "help": "fetch this log's hours that never succeeded",
    },
    "--run": {"action": "append", "help": "run id; repeatable, all by default"},
    "--max-pages": {
        "type": int,
        "default": MAX_PAGES,
        "help": "pages to follow per fetch",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail after the load if a fetch ended early",
    },
    "--allow-short": {
        "action": "store_true",
        "help": "succeed even if a fetch ended early",
    },
    "--user-agent": {
        "default": "editlens",
        "help": "contact details to send to the service",
    },
    "--wiki": {"default": DEFAULT_SITE.wiki, "help": "value of the wiki column"},
    "--server-name": {
        "default": DEFAULT_SITE.server_name,
        "help": "value of that column",
    },
    "--archive": {"help": "folder of NDJSON files; the warehouse's own by default"},
    "--every": {
        "type": float,
        "help": "seconds between batches; without it, catch up and stop",
    },
    "--save": {"help": "write the whole result to this table"},
    "--rows": {"type": int, "default": 50, "help": "rows to print"},
}
SITE = ("--wiki", "--server-name")
RESULT = ("--save", "--rows")

Handler = Callable[[SparkSession, Namespace], DataFrame | dict | list | None]
COMMANDS: dict[Handler, Sequence[str]] = {}


def command(*arg_names: str) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand of the same name, with the given ``ARGUMENTS``."""

    def register(handler: Handler) -> Handler:
        COMMANDS[handler] = arg_names
        return handler

    return register


@command("warehouse", "--copy-of")
def init(spark: SparkSession, args: Namespace) -> None:
    """Create the human, bot and dead-letter tables."""
    Warehouse.create(spark, args.warehouse, args.copy_of)


@command(
    "warehouse",
    "endpoint",
    "--hour",
    "--unloaded",
    "--user-agent",
    "--allow-short",
    *SITE,
)
def fetch(spark: SparkSession, args: Namespace) -> dict:
    """Fetch and load hourly windows from the live API; defaults to the last full hour."""
    warehouse = Warehouse.open(spark, args.warehouse)
    hours = args.hour or ([] if args.unloaded else [datetime.now(UTC) - HOUR])
    if args.unloaded:
        runs = read_files(spark, schemas.LOAD_RUN, args.unloaded)
        hours += repair.logged_hours(runs, unloaded_only=True)
    options = {
        "endpoint": args.endpoint,
        "user_agent": args.user_agent,
        "site": _site(args),
    }
    return loading.load_live(warehouse, hours, strict=not args.allow_short, **options)


@command("warehouse", "pages", "--run", "--max-pages", "--strict", *SITE)
def load_pages(spark: SparkSession, args: Namespace) -> dict:
    """Load saved API responses by following their pagination cursors."""
    warehouse = Warehouse.open(spark, args.warehouse)
    pages = read_files(spark, schemas.PAGE, args.pages)
    return loading.load_pages(
        warehouse, pages, args.run, args.max_pages, _site(args), args.strict
    )


@command("warehouse", "changes", "--hour", "--run", *SITE)
def load_changes(spark: SparkSession, args: Namespace) -> dict:
    """Load landed changes, optionally filtered by load window or run."""
    warehouse = Warehouse.open(spark, args.warehouse)
    changes = read_files(spark, schemas.RAW_CHANGE, args.changes)
    return loading.load_changes(warehouse, changes, args.hour, _site(args), args.run)


@command("warehouse", "changes", *SITE)
def merge(spark: SparkSession, args: Namespace) -> dict:
    """Upsert an ad hoc batch of landed changes without modifying their runs' archives."""
    changes = read_files(spark, schemas.RAW_CHANGE, args.changes)
    return loading.merge_changes(
        Warehouse.open(spark, args.warehouse), changes, _site(args)
    )


@command("warehouse")
def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate both edit tables, keeping the latest record for each event."""
    merging.deduplicate(Warehouse.open(spark, args.warehouse))


@command("warehouse", "changes", "runs", *SITE, *RESULT)
def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill the hours that have no successful run."""
    warehouse = Warehouse.open(spark, args.warehouse)
    changes = read_files(spark, schemas.RAW_CHANGE, args.changes)
    warehouse_runs = warehouse.run_log.read()
    runs = (
        read_files(spark, schemas.LOAD_RUN, args.runs) if args.runs else warehouse_runs
    )
    return repair.backfill(warehouse, runs, changes, _site(args))


@command("warehouse", "changes", "columns")
def migrate(spark: SparkSession, args: Namespace) -> None:
    """Add integer columns to both edit tables and backfill them from the landed changes."""
    changes = read_files(spark, schemas.RAW_CHANGE, args.changes)
    columns = dict(pair.split("=", 1) for pair in args.columns)
    migration.add_columns(Warehouse.open(spark, args.warehouse), changes, columns)


@command("warehouse", "--archive", *RESULT)
def reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the ids found only in the archive or only in the tables, per window."""
    warehouse = Warehouse.open(spark, args.warehouse)
    edits, bot_edits, _ = warehouse.read()
    return repair.reconcile_archive(_archive_lines(warehouse, args), edits, bot_edits)


@command("warehouse", "--archive", *RESULT)
def restore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append archived edits that are missing from both edit tables."""
    warehouse = Warehouse.open(spark, args.warehouse)
    return repair.restore_from_archive(warehouse, _archive_lines(warehouse, args))


@command("data", "output", *SITE, *RESULT)
def replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replay the dead-letter queue and write the recovered and still-rejected records."""
    dead_letters = read_stored_tables(spark, args.data).dead_letters
    return repair.replay_dead_letters(dead_letters, args.output, _site(args))


@command("warehouse", *RESULT)
def summarise(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the hourly summary from the edit tables."""
    return publishing.refresh_hourly_summary(Warehouse.open(spark, args.warehouse))


@command("reports", "data", "output", *RESULT)
def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a set of ten reports, each to its own folder."""
    return REPORT_SETS[args.reports](read_stored_tables(spark, args.data), args.output)


@command("query", "data", *RESULT)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query."""
    return QUERIES[args.query](spark, args.data)


@command("statement", "data", *RESULT)
def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run ad hoc SQL against the human, bot and dead-letter tables."""
    return run_sql(read_stored_tables(spark, args.data), args.statement)


@command("stream", "inputs", "output", "--every", *SITE)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table (a warehouse for 'load') as files arrive."""
    start_stream, input_schemas = STREAMS[args.stream]
    if len(args.inputs) != len(input_schemas):
        raise SystemExit(
            f"the {args.stream} stream reads {len(input_schemas)} folder(s)"
        )
    inputs = [
        stream_files(spark, schema, path)
        for schema, path in zip(input_schemas, args.inputs)
    ]
    trigger_interval = None if args.every is None else timedelta(seconds=args.every)
    options = {"site": _site(args)} if args.stream == "load" else {}
    start_stream(*inputs, args.output, trigger_interval, **options).awaitTermination()


@command("table", *RESULT)
def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Print a table."""
    return Table.open(spark, args.table).read()


@command("folder")
def compact(spark: SparkSession, args: Namespace) -> dict:
    """Compact small files in a warehouse or table, and list the retired files to expire."""
    if not Table.exists(spark, args.folder):
        return {
            "retired": merging.compact_warehouse(Warehouse.open(spark, args.folder))
        }
    table = Table.open(spark, args.folder)
    merging.compact(table)
    return {"retired": table.reclaim()}


def _site(args: Namespace) -> Site:
    return Site(args.wiki, args.server_name)


def _archive_lines(warehouse: Warehouse, args: Namespace) -> DataFrame:
    if args.archive:
        return read_lines(warehouse.spark, args.archive)
    return warehouse.archive.lines()


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="editlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        handler=None
    )
    for handler, arg_names in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(handler=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.handler is None:
        for name, function in QUERIES.items():
            print(f"{name:28}{inspect.getdoc(function)}")
        return

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("editlens").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"editlens {args.handler.__name__}"
    )
    result = args.handler(spark, args)
    if isinstance(result, DataFrame):
        (save_result(result, args.save) if args.save else result).show(
            args.rows, truncate=60
        )
    elif result is not None:
        print(json.dumps(result, indent=2))
