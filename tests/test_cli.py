import json

import pytest

from editlens.catalogue import QUERIES
from editlens.cli import main
from editlens.sources.tables import Table
from tests.builders import (
    body,
    change,
    list_data_files,
    delivery,
    edit,
    numbered,
    response,
    sorted_values,
    values,
    write_data_folder,
)


@pytest.fixture
def editlens(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def data_dir(tmp_path):
    return write_data_folder(
        tmp_path / "data",
        wiki_edits=[edit(), edit()],
        raw_changes=numbered(
            [delivery(change(rcid=2)), delivery(None, hour=1)], "delivery_id"
        ),
        api_pages=numbered(
            [response(None, body([change(rcid=3)]), hour=2)], "response_id"
        ),
    )


def test_list_shows_every_query_with_description(editlens):
    lines = editlens("list").splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_end_to_end_from_initial_load_to_report(spark, editlens, data_dir, tmp_path):
    warehouse = tmp_path / "warehouse"
    report_path = tmp_path / "health"
    editlens("init", warehouse, "--copy-of", data_dir)
    changes_path = f"{data_dir}/raw_changes.parquet"
    counts = editlens(
        "load-changes", warehouse, changes_path, "--hour", "2026-01-05T00:30Z"
    )
    assert json.loads(counts) == {"human": 1, "bot": 0, "dlq": 0}
    editlens(
        "load-pages", warehouse, f"{data_dir}/api_pages.parquet", "--wiki", "dewiki"
    )

    statement = "SELECT wiki FROM wiki_edits WHERE event_id = '3'"
    assert "dewiki" in editlens("sql", statement, warehouse)
    editlens("query", "table_health", warehouse, "--save", report_path)
    health = (
        Table.open(spark, str(report_path)).read().filter("table_name = 'wiki_edits'")
    )
    assert values(health, "total_rows") == [3]

    editlens("migrate", warehouse, changes_path, "page_size=newlen")
    assert json.loads(editlens("compact", warehouse)) == {"retired": []}
    (file,) = list_data_files(warehouse / "wiki_edits")
    assert sorted_values(spark.read.parquet(str(file)), "page_size") == [
        120,
        None,
        None,
    ]
    assert "2026-01-05 01:00:00" in editlens("backfill", warehouse, changes_path)


def test_stream_processes_available_data_and_stops(editlens, data_dir, tmp_path):
    editlens("stream", "routes", f"{data_dir}/raw_changes.parquet", tmp_path / "routes")
    assert "100.0" in editlens("show", tmp_path / "routes")
    with pytest.raises(SystemExit, match="reads 2 folder"):
        editlens("stream", "hourly-volume", data_dir, tmp_path / "hours")
