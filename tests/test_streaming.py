"""The streams give the batch result whatever the batches, the arrival order and the restarts."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from editlens import schemas
from editlens.operators.duckdb_sql import EDIT_COLUMNS, routed
from editlens.plans.duckdb_sql import stored_and_loaded
from editlens.plans.loading import load_changes
from editlens.plans.merging import compact_warehouse
from editlens.sources.datasets import stream_files, stream_table
from editlens.sources.duckdb_sql import UNPACKED_CHANGES
from editlens.sources.tables import Table
from editlens.sources.warehouse import Warehouse
from editlens.streaming import duckdb_sql, loading, monitors, sessions
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    at,
    change,
    make_changes_df,
    delivery,
    edit,
    make_edits_df,
    append_parquet_file,
    sorted_values,
    values,
    write_data_folder,
)
from tests.comparison import assert_matches_sql

STREAMS = [
    (monitors.monitor_routes, ["raw_changes"], duckdb_sql.STREAM_ROUTE_MONITOR),
    (
        monitors.raise_vandalism_alerts,
        ["raw_changes"],
        duckdb_sql.STREAM_VANDALISM_ALERTS,
    ),
    (monitors.monitor_rolling_volume, ["wiki_edits"], duckdb_sql.STREAM_ROLLING_VOLUME),
    (monitors.monitor_edit_wars, ["wiki_edits"], duckdb_sql.STREAM_EDIT_WAR_MONITOR),
    (loading.keep_latest, ["wiki_edits"], duckdb_sql.STREAM_DEDUP_LATEST),
    (sessions.track_sessions, ["wiki_edits"], duckdb_sql.STREAM_EDITOR_SESSIONS),
    (
        monitors.monitor_hourly_volume,
        ["wiki_edits", "wiki_bot_edits"],
        duckdb_sql.STREAM_HOURLY_VOLUME,
    ),
]


@pytest.fixture
def die_after_next_write(monkeypatch):
    """Once called, the next write of rows succeeds but its batch fails, so Spark repeats it."""
    publish = Table._publish

    def publish_and_die(table, version):
        monkeypatch.setattr(Table, "_publish", publish)
        publish(table, version)
        raise InterruptedError("stopped for the test")

    return lambda: monkeypatch.setattr(Table, "_publish", publish_and_die)


@pytest.mark.parametrize(
    ("start", "inputs", "statement"),
    STREAMS,
    ids=[start.__name__ for start, *_ in STREAMS],
)
def test_table_is_current_after_each_wave_and_a_repeated_batch(
    spark, tmp_path, die_after_next_write, start, inputs, statement
):
    tables = generate_edge_case_tables()
    data = tmp_path / "data"
    output = str(tmp_path / "output")

    def catch_up():
        start(
            *(stream_table(spark, str(data), name) for name in inputs), output
        ).awaitTermination()

    for wave in (0, 1):
        for name in inputs:
            append_parquet_file(
                data / f"{name}.parquet", tables[name][wave::2], schemas.BY_TABLE[name]
            )
        if wave:
            die_after_next_write()
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                catch_up()
        catch_up()
        result = Table.open(spark, output).read()
        assert not result.isEmpty()
        assert_matches_sql(result, statement, str(data))


def test_streamed_load_finishes_a_half_written_batch_without_doubling(
    spark, tmp_path, stop_at
):
    tables = generate_edge_case_tables()
    data_dir = write_data_folder(tmp_path / "data", **tables)
    landing = tmp_path / "landing"
    warehouse = Warehouse.create(spark, str(tmp_path / "warehouse"), copy_of=data_dir)
    for wave in range(3):
        append_parquet_file(landing, tables["api_pages"][wave::3], schemas.PAGE)

    def catch_up():
        pages = stream_files(spark, schemas.PAGE, str(landing), files_per_batch=1)
        stream = loading.load_page_stream(pages, warehouse.path)
        stream.awaitTermination()
        return [progress.batchId for progress in stream.recentProgress]

    with stop_at("wiki_edits", 3), pytest.raises(StreamingQueryException):
        catch_up()
    assert catch_up() == [1, 2]

    changes = routed(UNPACKED_CHANGES)
    letters = f"""SELECT error, ingested_at FROM wiki_dlq UNION ALL
                  SELECT error, ingested_at FROM {changes} WHERE route = 'dlq'"""
    archived = f"SELECT {EDIT_COLUMNS} FROM {changes} WHERE route <> 'dlq'"
    edits = f"SELECT * FROM {stored_and_loaded(UNPACKED_CHANGES)}"
    assert_matches_sql(warehouse.read_all_edits(), edits, data_dir)
    dead_letters = warehouse.dead_letters.read().drop("raw_payload")
    assert_matches_sql(dead_letters, letters, data_dir)
    assert_matches_sql(
        warehouse.archive.read().drop("ds", "run_name"), archived, data_dir
    )


def test_article_leaves_the_list_when_it_calms_down_while_the_stream_runs(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    output = str(tmp_path / "output")
    append_parquet_file(
        landing, [edit(byte_delta=delta) for delta in (4000, -4000, 0)], schemas.EDIT
    )
    edits = stream_files(spark, schemas.EDIT, str(landing))
    stream = monitors.monitor_edit_wars(edits, output, every=timedelta(seconds=0.1))
    try:
        stream.processAllAvailable()
        assert values(Table.open(spark, output).read(), "edit_war_score") == [8000.0]
        append_parquet_file(landing, [edit(user="Ben", byte_delta=9000)], schemas.EDIT)
        stream.processAllAvailable()
        assert Table.open(spark, output).read().isEmpty()
    finally:
        stream.stop()


def test_late_edit_unites_sessions_across_midnight_and_other_days_stay_put(
    spark, tmp_path
):
    tracked = sessions.Sessions(spark, str(tmp_path))
    midnight, gap = at(days=1), sessions.SESSION_GAP
    just_too_late = midnight + 2 * gap + timedelta(microseconds=1)
    first = [midnight - gap, midnight + gap, just_too_late, at(days=5)]
    tracked.absorb(
        make_edits_df(spark, [edit(event_timestamp=time) for time in first]),
        {"test": 0},
    )
    assert tracked.table.read().count() == 4
    later_day = tracked.table.files()[-1]

    tracked.absorb(
        make_edits_df(spark, [edit(event_timestamp=midnight, title="Beta")]),
        {"test": 1},
    )
    assert sorted_values(tracked.table.read()) == [
        ("Ada", midnight - gap, midnight + gap, 3, 2, 60),
        ("Ada", just_too_late, just_too_late, 1, 1, 20),
        ("Ada", at(days=5), at(days=5), 1, 1, 20),
    ]
    assert later_day in tracked.table.files()


def test_very_late_edit_reads_only_the_folders_near_it(spark, tmp_path, monkeypatch):
    tracked = sessions.Sessions(spark, str(tmp_path))
    daily = [edit(event_timestamp=at(days=day, hours=12)) for day in range(6)]
    tracked.absorb(make_edits_df(spark, daily), {"test": 0})

    opened, read_files = [], Table.read_files
    monkeypatch.setattr(
        Table,
        "read_files",
        lambda table, names: opened.extend(names) or read_files(table, names),
    )
    tracked.absorb(make_edits_df(spark, [daily[0], daily[5]]), {"test": 1})
    assert {name.split("/")[0].split("=")[1] for name in opened} == {
        "2026-01-05",
        "2026-01-10",
    }
    assert values(tracked.table.read().orderBy("session_end"), "total_edits") == [
        2,
        1,
        1,
        1,
        1,
        2,
    ]


def test_stream_follows_a_warehouse_and_counts_each_loaded_row_once(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "data", wiki_edits=[edit(event_id="stored")]
    )
    warehouse = Warehouse.create(spark, str(tmp_path / "warehouse"), copy_of=data_dir)
    landed, output = [], str(tmp_path / "volume")
    for hour in (0, 1):
        landed += [
            delivery(change(rcid=f"{hour}{user}", user=user), hour)
            for user in ("A", "Bot")
        ]
        load_changes(warehouse, make_changes_df(spark, landed))
        compact_warehouse(warehouse)
        streams = (
            stream_table(spark, warehouse.path, name) for name in warehouse.edit_tables
        )
        monitors.monitor_hourly_volume(*streams, output).awaitTermination()
        counted = sorted_values(
            spark.read.parquet(output), "editor_type", "edits_in_hour"
        )
        assert counted == [("Bot", hour + 1), ("Human", hour + 2)]
