"""Test API fetching and cursor pagination over saved responses, without network access."""

import io
import json
import urllib.error
import urllib.parse
import urllib.request

import pytest

from editlens.operators.changes import route_changes
from editlens.plans.loading import ShortFetchError, fetch_pages, load_live, load_pages
from editlens.schemas import PAGE
from editlens.sources import duckdb_sql, pages, queries, service
from editlens.sources.pages import RecentChanges
from editlens.sources.warehouse import Warehouse
from editlens.streaming.loading import UNREADABLE_PAGES, load_page_batch
from tests.builders import (
    at,
    body,
    change,
    make_changes_df,
    delivery,
    make_pages_df,
    response,
    sorted_values,
    values,
)
from tests.comparison import assert_matches_sql


def make_paginated_responses(page_count, fetch, hour=0):
    cursors = [None, *(f"c{i}" for i in range(1, page_count)), ""]
    return [
        response(cursor, body([change(rcid=i)], next_cursor), fetch=fetch, hour=hour)
        for i, (cursor, next_cursor) in enumerate(zip(cursors, cursors[1:]))
    ]


def test_audit_classifies_fetch_outcomes(spark):
    responses = [
        *reversed(make_paginated_responses(20, fetch=1)),
        *make_paginated_responses(21, fetch=2),
        response(None, body([change()], "loop"), fetch=3),
        response("loop", body([change(), None], "loop"), fetch=3),
        response(None, body([change()], "next"), fetch=4),
        response("next", "<html>busy</html>", status=503, fetch=4),
        response(None, body([change()], "unsaved"), fetch=5),
        response(None, None, status=None, fetch=6),
        response("", body([change()]), fetch=7),
        response(None, '{"error": "lagging"}', fetch=8),
        response(None, body([change()]), fetch=8),
    ]
    source = RecentChanges(make_pages_df(spark, responses))
    columns = ("fetch_id", "pages_read", "changes_read", "unused_responses", "outcome")
    assert sorted_values(source.audit(), *columns) == [
        (1, 20, 20, 0, "complete"),
        (2, 20, 20, 1, "capped"),
        (3, 20, 39, 0, "capped"),
        (4, 1, 1, 1, "failed"),
        (5, 1, 1, 0, "missing"),
        (6, 0, 0, 1, "failed"),
        (7, 0, 0, 1, "missing"),
        (8, 1, 0, 1, "complete"),
    ]
    assert source.report_cut_short() == {"capped": 2, "failed": 2, "missing": 2}
    assert source.changes().count() == 81


def test_source_applies_hour_filter_and_page_limit(spark):
    pages_df = make_pages_df(
        spark,
        make_paginated_responses(5, fetch=1)
        + make_paginated_responses(5, fetch=2, hour=1),
    )
    changes_df = RecentChanges(pages_df, hours=[at(hours=1)], max_pages=2).changes()
    assert sorted_values(changes_df, "fetch_id", "page_no", "position") == [
        (2, 1, 1),
        (2, 2, 1),
    ]


@pytest.mark.parametrize("name", ["fetch_audit", "recent_changes_source"])
def test_pagination_falls_back_to_joins_for_large_fetches(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(pages, "MAX_CURSORS_IN_ROW", 2)
    result_df = getattr(queries, name)(spark, awkward_dir)
    assert_matches_sql(result_df, getattr(duckdb_sql, name.upper()), awkward_dir)


@pytest.mark.parametrize("cursors_in_row", [500, 2])
def test_unlimited_pagination_stops_at_last_page_or_cursor_cycle(
    spark, monkeypatch, cursors_in_row
):
    monkeypatch.setattr(pages, "MAX_CURSORS_IN_ROW", cursors_in_row)
    cyclic_responses = [
        response(cursor, body([change()], next_cursor), fetch=2)
        for cursor, next_cursor in [(None, "a"), "ab", "ba"]
    ]
    source = RecentChanges(
        make_pages_df(spark, make_paginated_responses(7, fetch=1) + cyclic_responses),
        max_pages=None,
    )
    outcomes = sorted_values(source.audit(), "pages_read", "outcome")
    assert outcomes == [(3, "looped"), (7, "complete")]


def test_page_with_duplicate_json_key_loads_with_default_session_config(
    spark, tmp_path
):
    session = spark.newSession()
    body_json = body([change(rcid=n) for n in range(500)])
    body_json = body_json.replace('"fix"', '"fix", "comment": "last"', 1)
    # The second response body is intentionally truncated.
    pages_df = make_pages_df(
        session, [response(None, body_json), response(None, body_json[:-1], fetch=2)]
    )
    assert (
        pages.unpack_pages(pages_df).count()
        == RecentChanges(pages_df).changes().count()
        == 500
    )

    batch_warehouse, stream_warehouse = (
        Warehouse.create(session, str(tmp_path / name)) for name in "ab"
    )
    load_pages(batch_warehouse, pages_df)
    load_page_batch(stream_warehouse, pages_df, {"stream": 0})
    for warehouse in (batch_warehouse, stream_warehouse):
        comment_counts_df = warehouse.edits.read().groupBy("comment").count()
        assert sorted_values(comment_counts_df) == [("fix", 499), ("last", 1)]
    assert values(
        session.read.parquet(stream_warehouse.folder(UNREADABLE_PAGES)), "body"
    ) == [body_json[:-1]]


def test_payloads_preserve_number_format_so_dead_letters_replay_with_same_error(spark):
    numbers = [
        "120.0",
        "1e400",
        "-1.50E+2",
        "0.1234567890123456789012345678901234567890",
    ]
    base_change = change(comment='say "1.5", x: 2.0 \\', newlen="N")
    template = json.dumps(base_change, separators=(",", ":"), sort_keys=True)
    payloads = [template.replace('"N"', number) for number in numbers] + [
        "7.0",
        '"7.0"',
        "null",
    ]
    body_json = body(["E"]).replace('"E"', ", ".join(payloads))
    routed_df = route_changes(
        pages.unpack_pages(make_pages_df(spark, [response(None, body_json)]))
    )
    dead_letters = values(routed_df.orderBy("position"), "payload", "error")
    assert [payload for payload, _ in dead_letters] == payloads
    replayed_df = route_changes(
        make_changes_df(spark, [delivery(payload) for payload in payloads])
    )
    assert (
        values(replayed_df.orderBy("delivery_id"), "payload", "error") == dead_letters
    )
    assert dead_letters[0][1] == "invalid field type: newlen"


def test_id_exceeding_int64_keeps_full_precision(spark):
    routed_df = route_changes(
        make_changes_df(spark, [delivery(change(rcid=12345678901234567890))])
    )
    assert values(routed_df, "event_id") == ["12345678901234567890"]


@pytest.fixture
def fetch(monkeypatch):
    """Provide a function that reads one hour of stub responses and returns (rows, requests, delays)."""

    def read_hour(responses, **options):
        requests = []
        delays = []
        response_iter = iter(responses)

        def send(url):
            requests.append(dict(urllib.parse.parse_qsl(url.partition("?")[2])))
            return next(response_iter)

        monkeypatch.setattr(service.time, "sleep", delays.append)
        default_options = {
            "endpoint": "https://wiki.example/api",
            "hours": "2026-01-05T10:30+01:00",
        }
        reader = service.HourReader(default_options | options, send)
        (partition,) = reader.partitions()
        return [row[-3:-1] for row in reader.read(partition)], requests, delays

    return read_hour


def test_hour_is_requested_newest_first_with_delay_between_pages(fetch):
    rows, requests, delays = fetch([(200, body([], "a|1")), (200, body([]))])
    assert rows == [(None, 200), ("a|1", 200)]
    assert delays == [0, 0.5]
    assert requests[1] == requests[0] | {"rccontinue": "a|1"}
    param_values = [
        requests[0][name] for name in ("rcstart", "rcend", "rclimit", "rctype")
    ]
    assert param_values == [
        "2026-01-05T10:00:00Z",
        "2026-01-05T09:00:00Z",
        "500",
        "edit|new",
    ]


def test_failed_requests_are_saved_and_retried_with_backoff(fetch):
    failures = [(None, None), (200, '{"query": {"rec'), (429, body([], "ignored"))]
    rows, _, delays = fetch([*failures[:2], (200, body([], "a")), *failures])
    assert rows == [
        (None, None),
        (None, 200),
        (None, 200),
        ("a", None),
        ("a", 200),
        ("a", 429),
    ]
    assert delays == [0, 5, 10, 0.5, 5, 10]


def test_api_error_with_status_200_is_retried(fetch):
    rows, _, _ = fetch(
        [(200, '{"error": {"code": "lagging"}}'), (200, body([change()]))]
    )
    assert rows == [(None, 503), (None, 200)]


def test_pagination_stops_at_repeated_cursor_or_page_limit(fetch):
    assert len(fetch([(200, body([], "again"))] * 9)[0]) == 2
    assert (
        len(fetch([(200, body([], f"c{n}")) for n in range(9)], max_pages="3")[0]) == 3
    )


def test_live_load_reads_all_pages_and_raises_on_incomplete_fetch(spark, tmp_path):
    response_bodies = {
        page["request_cursor"]: page["body"]
        for page in make_paginated_responses(25, fetch=1)
    }

    class StubService(service.RecentChangesService):
        def send(self, url):
            params = dict(urllib.parse.parse_qsl(url.partition("?")[2]))
            is_first_hour = params["rcend"][11:13] == "00"
            return (
                (200, response_bodies[params.get("rccontinue")])
                if is_first_hour
                else (503, "busy")
            )

    warehouse = Warehouse.create(spark, str(tmp_path))
    with pytest.raises(ShortFetchError, match="{'failed': 1}"):
        load_live(
            warehouse,
            [at(), at(hours=1)],
            StubService,
            endpoint="",
            pause=0,
            retry_wait=0,
        )
    assert warehouse.edits.read().count() == 25
    assert sorted_values(warehouse.run_log.read(), "execution_time", "state") == [
        (at(), "success"),
        (at(hours=1), "failed"),
    ]


def test_hours_are_split_into_one_partition_per_connection():
    hours = ",".join(at(hours=hour).isoformat() for hour in range(10))
    reader = service.HourReader(
        {"endpoint": "", "hours": hours, "connections": "3"}, None
    )
    assert [len(partition.value) for partition in reader.partitions()] == [4, 3, 3]


def test_two_fetch_attempts_for_same_hour_can_be_read_together(spark):
    rows = []
    for fetched_at in (at(hours=1), at(hours=2)):
        options = {
            "endpoint": "",
            "hours": at().isoformat(),
            "clock": fetched_at.isoformat(),
        }
        reader = service.HourReader(options, lambda _: (200, body([change()])))
        rows += [
            dict(zip(PAGE.names, row)) for row in reader.read(reader.partitions()[0])
        ]
    changes_df = RecentChanges(make_pages_df(spark, rows)).changes()
    assert sorted_values(changes_df, "ingested_at") == [at(hours=1), at(hours=2)]


def test_http_errors_and_timeouts_are_returned_as_responses(monkeypatch):
    http_error = urllib.error.HTTPError("", 503, "busy", {}, io.BytesIO(b"later"))
    failures = [http_error, TimeoutError()]
    user_agents = []

    def failing_urlopen(request, *_, **__):
        user_agents.append(request.get_header("User-agent"))
        raise failures.pop(0)

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    source = service.RecentChangesService({"user_agent": "tests"})
    assert [source.send("https://wiki.example") for _ in range(2)] == [
        (503, "later"),
        (None, None),
    ]
    assert user_agents == ["tests", "tests"]


def test_hours_are_fetched_on_executors_and_loaded(spark, tmp_path):
    response_bodies = {
        ("00", None): body([change(rcid=1), change(rcid=2, user="TidyBot")], "more"),
        ("00", "more"): body([change(rcid=3, title="")]),
        ("01", None): body([change(rcid=1, comment="again")]),
    }

    class StubService(service.RecentChangesService):
        def send(self, url):
            params = dict(urllib.parse.parse_qsl(url.partition("?")[2]))
            return (
                200,
                response_bodies[params["rcend"][11:13], params.get("rccontinue")],
            )

    warehouse = Warehouse.create(spark, str(tmp_path))
    options = {"endpoint": "https://wiki.example/api", "clock": at(hours=3).isoformat()}
    pages_df = fetch_pages(warehouse, [at(), at(hours=1)], StubService, **options)
    assert load_pages(warehouse, pages_df) == {"human": 2, "bot": 1, "dlq": 1}
    assert values(warehouse.edits.read(), "comment", "window_start", "ingested_at") == [
        ("again", at(hours=1), at(hours=3))
    ]
