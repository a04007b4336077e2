"""Test full rewrites of the edit tables, which must shuffle complete rows at most once."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from editlens import runtime
from editlens.operators import dedup
from editlens.plans import loading, merging, migration, queries
from editlens.sources.tables import Table
from editlens.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    ABSENT,
    at,
    change,
    make_changes_df,
    delivery,
    edit,
    make_edits_df,
    sorted_values,
    values,
    write_data_folder,
)

PAGE_ID = {"page_id": "pageid"}
DATE_PARTITIONING = {"event_date": "CAST(event_timestamp AS DATE)"}


@pytest.fixture
def row_shuffles(spark, as_if_large, monkeypatch, capsys):
    """Record the number of full-row shuffles in each write to the human edits table."""
    original_stage_rows = Table._stage_rows
    shuffle_counts = []

    def stage_rows_spy(table, stage, partitioned_df):
        if table.path.endswith("wiki_edits"):
            partitioned_df.explain("formatted")
            plan = capsys.readouterr().out
            shuffle_counts.append(
                len(re.findall(r"\) Exchange\nInput .*(comment|max)#", plan))
            )
        return original_stage_rows(table, stage, partitioned_df)

    monkeypatch.setattr(Table, "_stage_rows", stage_rows_spy)
    return shuffle_counts


def copy_of(spark, tmp_path, edits):
    data_dir = write_data_folder(tmp_path / "data", wiki_edits=edits)
    return Warehouse.create(spark, str(tmp_path / "warehouse"), data_dir)


def counted(df):
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_rewrite_shuffles_once_and_skips_shuffle_without_source_matches(
    spark, tmp_path, row_shuffles
):
    stored_rows = [
        edit(event_id=str(n), event_timestamp=at(days=n)) for n in (1, 1, 2, 3)
    ]
    warehouse = copy_of(spark, tmp_path, stored_rows)
    merging.deduplicate(warehouse)
    for rcid in (2, 9):
        changes_df = make_changes_df(spark, [delivery(change(rcid=rcid, pageid=5))])
        migration.add_columns(warehouse, changes_df, PAGE_ID)
    assert row_shuffles == [1, 1, 0]
    migrated_rows = sorted_values(warehouse.edits.read(), "event_id", "page_id")
    assert migrated_rows == [("1", None), ("2", 5), ("3", None)]


def test_migration_preserves_and_backfills_duplicates_in_unmerged_table(
    spark, tmp_path
):
    timestamps = (at(), at(), at(days=1), None)
    stored_rows = [
        edit(event_id=event_id, event_timestamp=ts)
        for event_id in ("1", None)
        for ts in timestamps
    ]
    warehouse = copy_of(spark, tmp_path, stored_rows)
    migration.add_columns(
        warehouse, make_changes_df(spark, [delivery(change(pageid=5))]), PAGE_ID
    )
    assert sorted_values(
        warehouse.edits.read(), "event_id", "event_timestamp", "page_id"
    ) == [
        (event_id, ts, page_id)
        for event_id, page_id in (("1", 5), (None, None))
        for ts in timestamps
    ]


def test_migration_adds_columns_to_empty_tables(spark, tmp_path):
    warehouse = Warehouse.create(spark, str(tmp_path))
    migration.add_columns(warehouse, make_changes_df(spark, [delivery()]), PAGE_ID)
    assert sorted_values(warehouse.read_all_edits(), "page_id") == []


@pytest.mark.parametrize("broadcast_bytes", [dedup.MAX_BROADCAST_BYTES, 0])
def test_deduplicates_across_date_partitions_and_null_dates(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(dedup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(dedup, "ROWS_PER_SALT", 5)
    timestamps_by_id = {
        "same": [at(), at(hours=1)],
        "moved": [at(days=1), at()],
        "lost": [at(), None],
        "undated": [None, None],
        "frequent": [at()] * 9,
        None: [None, at(days=2), at()],
    }
    rows = [
        edit(event_id=event_id, event_timestamp=ts, revision_id=revision_id)
        for event_id, timestamps in timestamps_by_id.items()
        for revision_id, ts in enumerate(timestamps)
    ]
    partitioning = {"event_date": "CAST(event_timestamp AS DATE)"}
    deduped_df = dedup.latest_by_partition(make_edits_df(spark, rows), partitioning)
    latest_by_id = {row["event_id"]: row for row in rows}
    assert sorted_values(deduped_df) == sorted_values(
        make_edits_df(spark, list(latest_by_id.values()))
    )


@pytest.mark.parametrize(("copies", "passes"), [(2, 2), (9, 3)])
def test_initial_merge_scans_twice_with_extra_scan_only_for_hot_keys(
    spark, monkeypatch, copies, passes
):
    monkeypatch.setattr(dedup, "ROWS_PER_SALT", 5)
    stored_rows = [
        edit(event_id="moved", event_timestamp=at(days=n)) for n in range(copies)
    ] + [edit()]
    edits_df, rows_read = counted(make_edits_df(spark, stored_rows))
    assert len(dedup.latest_by_partition(edits_df, DATE_PARTITIONING).collect()) == 2
    assert rows_read.value == passes * len(stored_rows)


def test_only_skewed_date_partition_is_split_across_tasks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(dedup, "ROWS_PER_SALT", 50)
    days = [0] * 400 + list(range(1, 21)) * 20
    stored_rows = [
        edit(event_id=str(n), event_timestamp=at(days=day))
        for n, day in enumerate(days)
    ]
    stale_rows = [
        row | {"event_timestamp": at(days=20), "ingested_at": at()}
        for row in stored_rows[::40]
    ]
    hot_key_rows = [edit(event_id="", event_timestamp=at(days=1))] * 400
    deduped_df = dedup.latest_by_partition(
        make_edits_df(spark, stored_rows + stale_rows + hot_key_rows), DATE_PARTITIONING
    )
    assignments = values(deduped_df.select("event_timestamp", spark_partition_id()))
    assert len(assignments) == 801
    assert max(Counter(partition_id for _, partition_id in assignments).values()) < 150
    tasks_per_date = Counter(ts for ts, _ in set(assignments))
    assert [ts for ts in tasks_per_date if tasks_per_date[ts] > 1] == [at()]


@pytest.mark.parametrize("broadcast_bytes", [dedup.MAX_BROADCAST_BYTES, 0])
def test_partitioned_dedup_matches_latest_per_event_on_ties_and_nulls(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(dedup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    tied_rows = [
        edit(
            event_id=event_id,
            event_timestamp=at(days=day),
            ingested_at=ingested_at,
            revision_id=day % 3,
        )
        for event_id, ingested_at, first_day in (
            ("tied", at(), 100),
            ("no clock", None, 202),
        )
        for day in range(first_day, first_day + 3)
    ]
    for stored_rows in (
        [],
        [*generate_edge_case_tables()["wiki_edits"], *tied_rows] * 2,
    ):
        edits_df = make_edits_df(spark, stored_rows)
        deduped_df = dedup.latest_by_partition(edits_df, DATE_PARTITIONING)
        assert sorted_values(deduped_df) == sorted_values(
            dedup.latest_per_event(edits_df)
        )


def test_merge_and_migration_share_single_scan_of_changes(
    spark, empty_dir, monkeypatch
):
    changes_df, rows_read = counted(
        make_changes_df(spark, [delivery(change(pageid=5))])
    )
    monkeypatch.setattr(queries, "read_changes", lambda *_: changes_df)
    assert values(queries.migrate_edit_schema(spark, empty_dir), "page_id") == [5]
    assert rows_read.value == 1


def test_migration_pushes_down_source_id_range(spark, tmp_path, monkeypatch, capsys):
    def park_spy(df, label):
        df.explain("formatted")
        return original_park(df, label)

    original_park = runtime.park
    monkeypatch.setattr(runtime, "park", park_spy)
    warehouse = copy_of(spark, tmp_path, [edit(event_id=str(n)) for n in range(40, 45)])
    deliveries = [
        delivery(change(rcid=rcid, pageid=5)) for rcid in (41, 43, None, ABSENT)
    ]
    migration.add_columns(warehouse, make_changes_df(spark, deliveries), PAGE_ID)
    plans = capsys.readouterr().out
    assert "GreaterThanOrEqual(event_id,41), LessThanOrEqual(event_id,43)" in plans
    migrated_df = warehouse.edits.read().orderBy("event_id")
    assert values(migrated_df, "page_id") == [None, 5, None, 5, None]


@pytest.mark.parametrize("is_shared", [False, True])
def test_edge_case_backfill_matches_with_and_without_shared_parsing(
    spark, tmp_path, is_shared
):
    warehouse = copy_of(
        spark, tmp_path, [edit(event_id=None), edit(ingested_at=at(days=9))]
    )
    edge_cases = [
        delivery(change(pageid=5)),
        delivery(change(pageid=0)),
        delivery(change(pageid=6, title=""), hour=1),
        delivery(change(pageid=7, user="TidyBot")),
        delivery(change(rcid=2, pageid="8")),
        delivery(change(rcid=None, pageid=9)),
        delivery(None),
    ]
    for deliveries in (edge_cases, []):
        changes_df = make_changes_df(spark, deliveries)
        batch = (
            loading.route_batch(changes_df, integers=["pageid"])
            if is_shared
            else changes_df
        )
        loading.merge_changes(warehouse, batch)
        migration.add_columns(warehouse, batch, PAGE_ID)
        migrated_rows = sorted_values(warehouse.edits.read(), "event_id", "page_id")
        assert migrated_rows == [("1", 0), ("2", None), ("None", None), (None, None)]
        assert values(warehouse.bot_edits.read(), "page_id") == [7]
