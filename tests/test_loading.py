from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from editlens import schemas
from editlens.plans import loading, merging, migration, publishing, repair
from editlens.reports import queries as reports
from editlens.sources.tables import Table
from editlens.sources.warehouse import Warehouse
from tests.builders import (
    ABSENT,
    at,
    body,
    change,
    make_changes_df,
    list_data_files,
    delivery,
    edit,
    make_edits_df,
    make_df,
    make_pages_df,
    response,
    run,
    sorted_values,
    format_timestamp,
    values,
    write_data_folder,
)

DELIVERIES = [
    delivery(change(rcid=1)),
    delivery(change(rcid=1)),
    delivery(change(rcid=1, user="TidyBot")),
    delivery(change(rcid=ABSENT)),
    delivery(change(title="")),
    delivery(change(title="")),
    delivery(change(rcid=1, comment="redelivered"), hour=1),
    delivery(None, hour=1),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.create(spark, str(tmp_path / "warehouse"))


def collect_warehouse_rows(warehouse):
    outputs = (*warehouse.read(), warehouse.archive.read(), warehouse.run_log.read())
    return [sorted_values(df) for df in outputs]


def files(warehouse):
    return {path for path in Path(warehouse.path).rglob("*") if path.is_file()}


@pytest.fixture(scope="module")
def unbroken(spark, tmp_path_factory):
    """Return a baseline warehouse built from one uninterrupted load of all ``DELIVERIES``."""
    warehouse = Warehouse.create(spark, str(tmp_path_factory.mktemp("unbroken")))
    counts = loading.load_changes(warehouse, make_changes_df(spark, DELIVERIES))
    assert counts == {"human": 4, "bot": 1, "dlq": 3}
    return warehouse


def test_load_deduplicates_each_edit_table_but_not_archive_or_dead_letters(unbroken):
    assert sorted_values(
        unbroken.read_all_edits(), "table_name", "event_id", "comment"
    ) == [
        ("wiki_bot_edits", "1", "fix"),
        ("wiki_edits", "", "fix"),
        ("wiki_edits", "1", "redelivered"),
    ]
    assert (unbroken.dead_letters.read().count(), unbroken.archive.read().count()) == (
        3,
        5,
    )


def test_hours_can_be_loaded_separately_in_any_order(spark, warehouse, unbroken):
    for hour in (1, 0):
        loading.load_changes(
            warehouse, make_changes_df(spark, DELIVERIES), [at(hours=hour)]
        )
    assert collect_warehouse_rows(warehouse) == collect_warehouse_rows(unbroken)


@pytest.mark.parametrize(
    "landed", [DELIVERIES[6:], DELIVERIES], ids=["new", "partly loaded"]
)
def test_incremental_load_aggregates_batch_once(
    spark, warehouse, unbroken, monkeypatch, landed
):
    loading.load_changes(warehouse, make_changes_df(spark, DELIVERIES[:6]))
    original_tries = loading.RoutedBatch.tries
    calls = []

    def spy_on_tries(batch):
        calls.append(batch)
        return original_tries(batch)

    monkeypatch.setattr(loading.RoutedBatch, "tries", spy_on_tries)
    loading.load_changes(warehouse, make_changes_df(spark, landed))
    assert len(calls) == 1
    assert collect_warehouse_rows(warehouse) == collect_warehouse_rows(unbroken)


def test_compaction_preserves_rows_and_load_idempotency(spark, warehouse):
    attempts = [
        make_changes_df(spark, [delivery(delay=delay), delivery(None)])
        for delay in (0, 5)
    ]
    batches = [loading.route_batch(changes) for changes in attempts]
    for batch in batches:
        loading.append_batch(warehouse, batch)
        loading.archive_batch(warehouse, batch, whole_runs=False)
    rows_before = collect_warehouse_rows(warehouse)

    tables = [warehouse.dead_letters, warehouse.archive.table, warehouse.edits]
    for table in tables:
        merging.compact(Table.open(spark, table.path))
    loading.append_batch(warehouse, batches[0])
    assert [len(table.files()) for table in tables] == [1, 1, 1]
    assert collect_warehouse_rows(warehouse) == rows_before
    merging.deduplicate(warehouse)
    assert warehouse.edits.read().count() == 1


def test_repeated_or_empty_load_writes_nothing(spark, unbroken):
    files_before = files(unbroken)
    loading.load_changes(
        unbroken, make_changes_df(spark, DELIVERIES[::-1]).repartition(3)
    )
    loading.load_changes(unbroken, make_changes_df(spark, []))
    loading.load_pages(unbroken, make_pages_df(spark, [response(None, body([]))]))
    assert files(unbroken) == files_before


def test_retry_replaces_edits_and_archive_but_appends_dead_letters(spark, warehouse):
    for delay in (0, 5):
        deliveries = [delivery(delay=delay), delivery("7", delay=delay)]
        loading.load_changes(warehouse, make_changes_df(spark, deliveries))
    for table in (warehouse.edits, warehouse.dead_letters, warehouse.archive.table):
        assert (
            spark.read.load(table.path, table.file_format).count()
            == table.read().count()
        )
    assert sorted_values(
        warehouse.read_all_outputs(), "output_name", "ingested_at"
    ) == [
        ("archive", at(minutes=70)),
        ("wiki_dlq", at(minutes=65)),
        ("wiki_dlq", at(minutes=70)),
        ("wiki_edits", at(minutes=70)),
    ]


@pytest.mark.parametrize(
    ("table", "version"),
    [("archive", 2), ("wiki_dlq", 2), ("wiki_edits", 2), ("load_runs", 2)],
)
def test_load_recovers_from_interruption_at_any_write_and_includes_new_data(
    spark, warehouse, unbroken, stop_at, table, version
):
    with stop_at(table, version), pytest.raises(InterruptedError):
        loading.load_changes(warehouse, make_changes_df(spark, DELIVERIES[:6]))
    assert values(warehouse.run_log.read(), "state") == (
        [] if table == "load_runs" else ["failed"]
    )
    loading.load_changes(
        Warehouse.open(spark, warehouse.path), make_changes_df(spark, DELIVERIES)
    )
    assert collect_warehouse_rows(warehouse) == collect_warehouse_rows(unbroken)


def test_restart_does_not_rewrite_already_archived_batch(
    spark, warehouse, unbroken, new_run
):
    batch = loading.route_batch(make_changes_df(spark, DELIVERIES))
    loading.archive_batch(warehouse, batch)
    loading.append_batch(warehouse, batch)
    archive_files = list_data_files(warehouse.archive.table.path)

    new_run()
    reordered = make_changes_df(spark, DELIVERIES[::-1]).repartition(3)
    loading.load_changes(Warehouse.open(spark, warehouse.path), reordered)
    assert list_data_files(warehouse.archive.table.path) == archive_files
    assert collect_warehouse_rows(warehouse) == collect_warehouse_rows(unbroken)


def test_archive_is_rewritten_when_rows_differ_or_after_intervening_write(
    spark, warehouse
):
    def archive_and_read(*payloads, whole_runs=True):
        batch = loading.route_batch(make_changes_df(spark, [*map(delivery, payloads)]))
        loading.archive_batch(warehouse, batch, whole_runs)
        return sorted_values(warehouse.archive.read(), "revision_id")

    with_revid = change()
    without_revid = change(revid=None)
    assert archive_and_read(with_revid) == [11]
    assert archive_and_read(with_revid, with_revid, with_revid) == [11, 11, 11]
    assert archive_and_read(without_revid) == [None]
    assert archive_and_read(with_revid, whole_runs=False) == [11, None]
    assert archive_and_read(without_revid) == [None]
    assert archive_and_read() == archive_and_read(None) == [None]


def test_task_retries_do_not_lose_or_duplicate_rows(spark, warehouse, unbroken):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost for the test")

    changes = make_changes_df(spark, DELIVERIES)
    loading.load_changes(
        warehouse, changes.mapInArrow(fail_on_first_attempt, changes.schema)
    )
    assert collect_warehouse_rows(warehouse) == collect_warehouse_rows(unbroken)
    logs = [
        values(w.run_log.table.read().orderBy("run_id")) for w in (warehouse, unbroken)
    ]
    assert logs[0] == logs[1]


def test_run_archive_is_complete_when_its_windows_load_separately(spark, warehouse):
    deliveries = [
        delivery(change(rcid=hour), hour) | {"run_id": "manual"} for hour in (0, 1)
    ]
    for hour in (0, 1):
        loading.load_changes(
            warehouse, make_changes_df(spark, deliveries), [at(hours=hour)]
        )
    assert sorted_values(warehouse.archive.read(), "event_id") == ["0", "1"]
    assert values(warehouse.run_log.read(), "run_id", "human_rows") == [("manual", 2)]


def test_hourly_loads_limit_write_amplification_and_leave_no_stale_files(
    spark, warehouse
):
    def count_rows(paths):
        return sum(pq.read_metadata(path).num_rows for path in paths)

    for hour in range(4):
        # Each hour redelivers the last change from the previous hour.
        deliveries = [delivery(change(rcid=10 * hour + n), hour) for n in range(11)]
        files_before = list_data_files(warehouse.edits.path)
        loading.load_changes(warehouse, make_changes_df(spark, deliveries))
        assert count_rows(list_data_files(warehouse.edits.path) - files_before) <= 21
    assert count_rows(list_data_files(warehouse.edits.path)) == 41
    assert not list(Path(warehouse.path).glob("*/_retired"))
    (version_file,) = Path(warehouse.edits.path).glob("_versions/*.version")
    assert version_file.stat().st_size < 3_000


def test_run_log_is_seeded_from_copy_and_used_by_backfill_and_audits(spark, tmp_path):
    fetched_run = {
        "run_id": run(2)["run_id"],
        "execution_time": at(hours=2.5),
        "state": "fetched",
    }
    failed_run = {
        "run_id": "idle",
        "execution_time": at(hours=9),
        "tries": 3,
        "state": "failed",
    }
    data_dir = write_data_folder(tmp_path / "data", load_runs=[fetched_run, failed_run])
    warehouse = Warehouse.create(spark, str(tmp_path / "warehouse"), copy_of=data_dir)
    deliveries = [
        delivery(),
        delivery(delay=5),
        delivery(change(rcid=2), 1),
        delivery(None, 2),
    ]
    changes = make_changes_df(spark, deliveries)

    loading.load_changes(
        warehouse, changes, runs=[run(hour)["run_id"] for hour in (0, 2)]
    )
    assert sorted_values(warehouse.run_log.read()) == [
        ("idle", at(hours=9), None, 3, "failed", None, None, None),
        (run(0)["run_id"], at(), at(minutes=65), 2, "success", 2, 0, 0),
        (run(2)["run_id"], at(hours=2.5), None, None, "success", 0, 0, 1),
    ]
    backfill_report = repair.backfill(warehouse, warehouse.run_log.read(), changes)
    assert values(backfill_report) == [(at(hours=1), 1, 0, 1, 0)]
    audit = reports.run_log_audit(spark, warehouse.path).orderBy("window_start")
    assert values(audit, "finding") == [
        "loaded",
        "loaded",
        "success without rows",
        "not loaded",
    ]
    assert reports.ingestion_gaps(spark, warehouse.path).isEmpty()


def test_added_columns_survive_interruption_rerun_and_later_loads(
    spark, warehouse, stop_at
):
    deliveries = [
        delivery(change(rcid=1, pageid=5)),
        delivery(change(rcid=1, pageid=0)),
        delivery(change(rcid=1, pageid=6, user="TidyBot")),
        delivery(change(rcid=2, pageid="7")),
        delivery(change(rcid=None, pageid=8)),
    ]
    changes = make_changes_df(spark, deliveries)
    columns = {"page_id": "pageid"}
    loading.load_changes(warehouse, changes)
    report = values(reports.headline_summary(spark, warehouse.path))

    with stop_at("wiki_edits", 3), pytest.raises(InterruptedError):
        migration.add_columns(warehouse, changes, columns)
    assert warehouse.edits.read().count() == 3
    migration.add_columns(warehouse, changes, columns)
    assert values(reports.headline_summary(spark, warehouse.path)) == report

    new_changes = make_changes_df(
        spark, [delivery(change(rcid=n, pageid=9), hour=1) for n in ("", 3)]
    )
    loading.load_changes(warehouse, new_changes)
    migration.add_columns(warehouse, new_changes, columns)
    assert sorted_values(warehouse.edits.read(), "event_id", "page_id") == [
        ("", None),
        ("1", 0),
        ("2", None),
        ("3", 9),
        ("None", None),
    ]
    assert values(warehouse.bot_edits.read(), "page_id") == [6]
    with pytest.raises(schemas.SchemaError, match="title"):
        migration.add_columns(warehouse, new_changes, {"Title": "pageid"})


def test_incomplete_fetch_loads_available_pages_and_is_recorded_once(spark, warehouse):
    responses = [
        response(None, body([change()], "lost")),
        response(None, "", fetch=2, hour=1),
    ]
    pages = make_pages_df(spark, responses)
    run_ids = [run()["run_id"]]
    loading.load_pages(warehouse, pages, run_ids)
    with pytest.raises(loading.ShortFetchError, match="missing"):
        loading.load_pages(warehouse, pages, run_ids, strict=True)
    incomplete_fetches = Table.open(
        spark, warehouse.folder(loading.SHORT_FETCHES)
    ).read()
    assert values(incomplete_fetches, "window_start", "outcome") == [(at(), "missing")]
    assert values(warehouse.run_log.read(), "state") == ["failed"]
    assert warehouse.edits.read().first().asDict() == edit()


def write_daily_partitions(spark, warehouse, keep_history=True):
    """Write event IDs 1 to 3 to separate date partitions and ID 4 to the null partition."""
    timestamps = [at(days=1), at(days=2), at(days=3), None]
    rows = [
        edit(event_id=str(n), event_timestamp=ts) for n, ts in enumerate(timestamps, 1)
    ]
    merging.upsert(warehouse.edits, make_edits_df(spark, rows))
    return Warehouse(spark, warehouse.path, keep_history)


def test_merge_moves_events_between_partitions_without_rewriting_other_files(
    spark, warehouse
):
    warehouse = write_daily_partitions(spark, warehouse)
    version_before = warehouse.edits.version()
    files_before = warehouse.edits.files()
    updates = [
        delivery(change(rcid=n, timestamp=format_timestamp(at(days=3))), hour=1)
        for n in (1, 4)
    ]
    loading.merge_changes(warehouse, make_changes_df(spark, updates))

    assert set(warehouse.edits.files()) & set(files_before) == set(files_before[1:3])
    partitions = warehouse.edits.partitions()
    assert partitions == {"event_date=2026-01-07", "event_date=2026-01-08"}
    assert sorted_values(merging.changes_by_date(warehouse.edits, version_before)) == [
        (date(2026, 1, 6), 1, 0, 0, 1),
        (date(2026, 1, 7), 1, 1, 0, 0),
        (date(2026, 1, 8), 1, 3, 2, 0),
        (None, 1, 0, 0, 1),
    ]


def test_upsert_matches_null_ids_across_date_partitions(spark, warehouse):
    for day in (1, 2):
        rows = [
            edit(event_id=None, event_timestamp=at(days=day), ingested_at=at(days=day))
        ]
        merging.upsert(warehouse.edits, make_edits_df(spark, rows))
    assert values(warehouse.edits.read(), "event_timestamp") == [at(days=2)]


def test_merge_log_classifies_new_updated_identical_and_stale_records(spark):
    existing = [
        edit(event_id=name) for name in ("equal", "newer", "stale", "untouched")
    ]
    incoming = [
        edit(event_id="equal"),
        edit(event_id="new"),
        edit(event_id="new"),
        edit(event_id="newer", ingested_at=at(days=1), comment="offered"),
        edit(event_id="stale", ingested_at=at(), comment="offered"),
    ]
    log = merging.merge_log(
        make_edits_df(spark, existing), make_edits_df(spark, incoming)
    )
    assert sorted_values(log, "event_id", "action", "incoming_rows", "comment") == [
        ("equal", "unchanged", 1, "fix"),
        ("new", "inserted", 2, "fix"),
        ("newer", "updated", 1, "offered"),
        ("stale", "unchanged", 1, "fix"),
    ]


def test_summary_reflects_updated_event_times_and_ignores_repeated_load(
    spark, warehouse
):
    warehouse = write_daily_partitions(spark, warehouse)
    publishing.refresh_hourly_summary(warehouse)
    updates = [
        delivery(
            change(rcid=1, minor="", timestamp=format_timestamp(at(days=2))), hour=1
        )
    ]
    columns = (
        "hour_bucket",
        "total_edits",
        "minor_edits",
        "total_churn",
        "previous_edits",
    )
    for previous_edits in (1, 2):
        loading.merge_changes(warehouse, make_changes_df(spark, updates))
        assert sorted_values(
            publishing.refresh_hourly_summary(warehouse), *columns
        ) == [
            (at(days=2), 2, 1, 40, previous_edits),
            (at(days=3), 1, 0, 20, 1),
        ]


def test_refresh_without_new_data_reports_unchanged_counts(spark, warehouse):
    warehouse = write_daily_partitions(spark, warehouse)
    for previous_edits in (0, 1):
        summary = publishing.refresh_hourly_summary(warehouse)
        assert (
            values(summary, "total_edits", "previous_edits")
            == [(1, previous_edits)] * 3
        )


def test_summary_refresh_does_not_require_table_history(spark, warehouse):
    warehouse = write_daily_partitions(spark, warehouse, keep_history=False)
    publishing.refresh_hourly_summary(warehouse)
    updates = [delivery(change(rcid=1, timestamp=format_timestamp(at(days=2))), hour=1)]
    loading.load_changes(warehouse, make_changes_df(spark, updates))
    summary = publishing.refresh_hourly_summary(warehouse)
    assert sorted_values(summary, "hour_bucket", "total_edits", "previous_edits") == [
        (at(days=2), 2, 1),
        (at(days=3), 1, 1),
    ]


def test_missing_rows_are_detected_and_restored_from_archive(spark, warehouse):
    deliveries = [delivery(change(rcid=1)), delivery(change(rcid=2, user="TidyBot"))]
    loading.load_changes(warehouse, make_changes_df(spark, deliveries))
    rows_before = collect_warehouse_rows(warehouse)
    warehouse.bot_edits.replace(make_edits_df(spark, []))
    lines = warehouse.archive.lines()

    audit = repair.reconcile_archive(lines, *warehouse.read()[:2])
    assert values(audit) == [(at(), 2, 1, 1, 0)]
    restored = repair.restore_from_archive(warehouse, lines)
    assert values(restored, "table_name", "event_id") == [("wiki_bot_edits", "2")]
    assert collect_warehouse_rows(warehouse) == rows_before
    assert repair.restore_from_archive(warehouse, lines).isEmpty()


def test_rejected_lines_are_quarantined_with_raw_text(spark, tmp_path):
    # Intentionally truncated JSON.
    line = {"line_id": 1, "object_name": "raw/a.ndjson", "line": '{"wiki": "enw'}
    repair.validate_archive_lines(
        make_df(spark, [line], schemas.ARCHIVE_LINE), str(tmp_path)
    )
    quarantined = Table.open(spark, str(tmp_path / "rejected")).read()
    assert quarantined.first().asDict() == line | {"error": "not a JSON object"}


def test_replayed_dead_letters_can_be_upserted(spark, warehouse, tmp_path):
    deliveries = [
        delivery(change(oldlen="100")),
        delivery(change(oldlen="100", newlen="many")),
    ]
    loading.load_changes(warehouse, make_changes_df(spark, deliveries))
    repair.replay_dead_letters(warehouse.dead_letters.read(), str(tmp_path))

    merging.upsert(
        warehouse.edits, Table.open(spark, str(tmp_path / "recovered_human")).read()
    )
    assert warehouse.edits.read().first().asDict() == edit(window_start=None)
    rejected = Table.open(spark, str(tmp_path / "still_rejected")).read()
    assert values(rejected, "raw_payload", "error") == [
        (deliveries[1]["payload"], "invalid field type: newlen")
    ]


def test_backfill_loads_only_gaps_between_successful_runs(spark, warehouse):
    states = {0: "success", 1: "failed", 3: "success", 4: "failed"}
    runs = [
        {"execution_time": at(hours=hour), "state": state}
        for hour, state in states.items()
    ]
    deliveries = [delivery(change(rcid=hour), hour) for hour in (0, 1, 4)] + [
        delivery(None, hour=1)
    ]
    run_log = make_df(spark, runs, schemas.LOAD_RUN)
    report = repair.backfill(warehouse, run_log, make_changes_df(spark, deliveries))
    assert sorted_values(report) == [
        (at(hours=1), 2, 1, 1, 0),
        (at(hours=2), 0, 0, 0, 0),
    ]
    assert values(warehouse.archive.read(), "event_id") == ["1"]
    assert repair.logged_hours(run_log, unloaded_only=True) == [
        at(hours=1),
        at(hours=4),
    ]


def test_published_quality_checks_reflect_current_table_data(
    spark, warehouse, tmp_path
):
    def publish_and_get_failed_checks():
        results = publishing.publish_notebook(
            warehouse.read(), str(tmp_path / "reports")
        )
        return sorted_values(results.filter("NOT passed"), "report")

    loading.load_changes(warehouse, make_changes_df(spark, [delivery()]))
    assert publish_and_get_failed_checks() == []
    warehouse.edits.append(make_edits_df(spark, [edit(user="")]))
    assert publish_and_get_failed_checks() == ["duplicate_rate", "null_profile"]
    published = spark.read.parquet(str(tmp_path / "reports" / "headline_summary"))
    assert values(published, "total_human_edits") == [2]
