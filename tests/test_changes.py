import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from editlens import schemas
from editlens.operators.changes import (
    Site,
    accepted,
    dead_letters,
    parse_changes,
    route_changes,
)
from editlens.operators.dedup import latest_per_event
from editlens.operators.hours import (
    cap_per_window,
    filter_to_windows,
    select_hour_window,
)
from editlens.operators.records import enforce_schema
from tests.builders import (
    ABSENT,
    at,
    change,
    make_changes_df,
    delivery,
    edit,
    make_edits_df,
    make_df,
    sorted_values,
    format_timestamp,
    values,
    without_absent,
)

EMOJI = "\N{GRINNING FACE}"
PADDED = "\tAlpha\N{NO-BREAK SPACE}"
MISSING_FIELDS_ERROR = {"route": "dlq", "error": "missing required fields"}
INVALID_TIMESTAMP_ERROR = {"route": "dlq", "error": "invalid timestamp"}


def invalid_type_error(key):
    return {"route": "dlq", "error": f"invalid field type: {key}"}


# Pairs of (field overrides applied to a valid change, expected output values).
CASES = [
    *(
        ({key: missing_value}, MISSING_FIELDS_ERROR)
        for key in ("title", "user", "timestamp")
        for missing_value in (ABSENT, None, "")
    ),
    ({"title": 0}, MISSING_FIELDS_ERROR),
    ({"title": "", "user": "TidyBot", "oldlen": "n/a"}, MISSING_FIELDS_ERROR),
    ({"title": ABSENT, "Title": "Alpha"}, MISSING_FIELDS_ERROR),
    ({"title": "  "}, {"route": "human", "normalized_title": ""}),
    ({"title": PADDED}, {"title": PADDED, "normalized_title": "Alpha"}),
    ({"title": 5, "oldlen": "100"}, invalid_type_error("title")),
    ({"oldlen": "100", "user": 5}, invalid_type_error("oldlen")),
    ({"newlen": 120.0}, invalid_type_error("newlen")),
    ({"comment": {"text": "x"}, "user": 5}, invalid_type_error("comment")),
    ({"user": ["Ada"], "revid": "x"}, invalid_type_error("user")),
    ({"revid": True, "ns": "main"}, invalid_type_error("revid")),
    ({"ns": "main", "timestamp": "soon"}, invalid_type_error("ns")),
    ({"timestamp": 1767571200}, INVALID_TIMESTAMP_ERROR),
    ({"timestamp": "2026-02-29T10:00:00Z"}, INVALID_TIMESTAMP_ERROR),
    ({"timestamp": "2026-01-05T24:00:00Z"}, INVALID_TIMESTAMP_ERROR),
    ({"timestamp": "2026-01-05T23:59:60Z"}, INVALID_TIMESTAMP_ERROR),
    ({"timestamp": "2026-1-5T09:30:00Z"}, INVALID_TIMESTAMP_ERROR),
    ({"timestamp": "2026-01-05T09:30:00+00:00"}, INVALID_TIMESTAMP_ERROR),
    ({"timestamp": "2024-02-29T10:00:00Z"}, {"route": "human"}),
    *(({"user": name}, {"route": "bot"}) for name in ("TidyBOT", "Abbott")),
    *(({"bot": value}, {"route": "bot"}) for value in (True, 1, "false", [0])),
    *(({"bot": value}, {"route": "human"}) for value in ("", False, 0, None, [], {})),
    ({"extra": {"bot": True, "minor": ""}}, {"route": "human", "is_minor": False}),
    *(({"minor": value}, {"is_minor": True}) for value in ("", False, None)),
    *(({"userid": value}, {"user_is_anon": True}) for value in (0, 0.0)),
    *(
        ({"userid": value}, {"user_is_anon": False})
        for value in (ABSENT, None, "0", False)
    ),
    *(({"oldlen": value}, {"byte_delta": 120}) for value in (ABSENT, None, "", [])),
    (
        {"revid": "", "ns": None},
        {"route": "human", "revision_id": None, "namespace": None},
    ),
    *(
        ({"comment": value}, {"route": "human", "comment": ""})
        for value in (ABSENT, None, 0)
    ),
    ({"comment": EMOJI * 501}, {"comment": EMOJI * 500}),
    ({"rcid": ABSENT}, {"event_id": ""}),
    ({"rcid": None}, {"event_id": "None"}),
    ({"rcid": "007"}, {"event_id": "007"}),
    ({"rcid": 700.0}, {"event_id": "700.0"}),
    ({"type": ABSENT}, {"event_type": ""}),
    ({"type": None}, {"event_type": None}),
    ({"type": "log"}, {"route": "human", "event_type": "log"}),
]


@pytest.fixture(scope="module")
def outcomes(spark):
    deliveries = [delivery(change(**overrides)) for overrides, _ in CASES]
    return (
        route_changes(make_changes_df(spark, deliveries))
        .orderBy("delivery_id")
        .collect()
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_parses_and_routes_change_with_field_overrides(outcomes, number):
    overrides, expected = CASES[number]
    assert {name: outcomes[number][name] for name in expected} == expected, overrides


def test_valid_change_produces_complete_record_for_given_site(spark):
    routed = route_changes(
        make_changes_df(spark, [delivery()]), Site("dewiki", "de.wiki.example")
    )
    assert accepted(routed).first().asDict() == edit(
        wiki="dewiki", server_name="de.wiki.example"
    )


def test_dead_letters_preserve_raw_payload(spark):
    # Intentionally invalid payloads.
    payloads = [None, "", "null", ' { "title" :  "cut', '{ "title" : "" }']
    routed = route_changes(
        make_changes_df(spark, [delivery(payload) for payload in payloads])
    )
    assert values(dead_letters(routed), "raw_payload") == payloads
    assert accepted(routed).isEmpty()


TEXTS = st.text(st.characters(codec="utf-8"), max_size=6)
SCALARS = st.none() | st.booleans() | st.integers(-(2**63), 2**63 - 1) | TEXTS
JSON_VALUES = st.recursive(
    SCALARS | st.floats(allow_nan=False, allow_infinity=False),
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(TEXTS, inner, max_size=2),
    max_leaves=3,
)
FIELD_OVERRIDES = st.dictionaries(
    st.sampled_from([*change(), "minor", "bot"]), JSON_VALUES, max_size=4
)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(FIELD_OVERRIDES, min_size=60, max_size=60))
def test_json_parsing_matches_python(spark, override_sets):
    changes = [change(**overrides) for overrides in override_sets]
    parsed = parse_changes(
        make_changes_df(spark, [delivery(payload) for payload in changes])
    )
    for payload, row in zip(changes, parsed.orderBy("delivery_id").collect()):
        for key, dtype in {
            "rcid": int,
            "ns": int,
            "oldlen": int,
            "title": str,
            "user": str,
        }.items():
            assert row[key] == (payload[key] if type(payload[key]) is dtype else None)
        assert (row.has_minor, row.bot_flag) == (
            "minor" in payload,
            bool(payload.get("bot")),
        )


def test_deduplication_keeps_entire_latest_row_and_applies_tiebreakers(spark):
    duplicates = [
        edit(event_id="clock", ingested_at=at(hours=2), comment=None, title="wins"),
        edit(event_id="clock", window_start=at(hours=9)),
        edit(event_id="window", window_start=at(hours=1), revision_id=1, title="wins"),
        edit(event_id="window", window_start=None, revision_id=2, title="zzz"),
        edit(event_id="revision", revision_id=2, title="wins"),
        edit(event_id="revision", revision_id=1, title="zzz"),
        edit(event_id=None, title="wins"),
        edit(event_id=None, title="Wins"),
    ]
    for rows in (duplicates, duplicates[::-1]):
        deduplicated = latest_per_event(make_edits_df(spark, rows))
        assert sorted_values(deduplicated, "event_id", "title", "comment") == [
            ("clock", "wins", None),
            ("revision", "wins", "fix"),
            ("window", "wins", "fix"),
            (None, "wins", "fix"),
        ]


def test_hour_boundary_matches_two_windows_and_invalid_timestamp_uses_delivery_window(
    spark,
):
    deliveries = [
        delivery(change(timestamp=format_timestamp(at(hours=1)))),
        delivery(change(timestamp=format_timestamp(at(hours=1, seconds=1)))),
        delivery(change(timestamp="soon"), hour=1),
        delivery(change(type="log")),
    ]
    runs = [
        {"run_id": f"r{hour}", "execution_time": at(hours=hour, minutes=20)}
        for hour in (0, 1)
    ]
    run_log = make_df(spark, runs, schemas.LOAD_RUN)
    selected = select_hour_window(make_changes_df(spark, deliveries), run_log)
    pairs = sorted_values(selected, "run_id", "delivery_id")
    assert pairs == [("r0", 1), ("r1", 1), ("r1", 2), ("r1", 3)]


def test_cap_keeps_latest_changes_per_window(spark, as_if_large):
    deliveries = [
        delivery(change(rcid=n, timestamp=format_timestamp(at(minutes=n // 2))))
        for n in range(40)
    ]
    deliveries += [delivery(None), delivery(None, hour=1)]
    capped = cap_per_window(make_changes_df(spark, deliveries), cap=3)
    assert sorted_values(capped, "window_start", "recency_rank", "rcid") == [
        (at(), 1, 39),
        (at(), 2, 38),
        (at(), 3, 37),
        (at(hours=1), 1, None),
    ]


def test_window_filter_truncates_timestamps_to_hour(spark):
    changes = make_changes_df(spark, [delivery(hour=hour) for hour in range(3)])
    assert values(
        filter_to_windows(changes, [at(hours=1, minutes=59)]), "window_start"
    ) == [at(hours=1)]
    assert filter_to_windows(changes, []).isEmpty()


def test_enforce_schema_reports_first_invalid_column(spark):
    valid_record = {
        "wiki": "",
        "title": "Alpha",
        "ingested_at": format_timestamp(at()),
        "unknown": 1,
    }
    errors = {
        None: {},
        "missing required field: title": {"title": None, "namespace": "0"},
        "missing required field: ingested_at": {"ingested_at": ABSENT},
        "invalid field type: event_id": {"event_id": 1, "wiki": None},
        "invalid field type: byte_delta": {"byte_delta": 2.0},
        "invalid field type: is_minor": {"is_minor": "true"},
        "invalid field type: window_start": {"window_start": "2026-01-05"},
    }
    lines = [
        {"line": json.dumps(without_absent(valid_record | overrides))}
        for overrides in errors.values()
    ]
    validated = enforce_schema(make_df(spark, lines, schemas.ARCHIVE_LINE))
    expected = [(error, None if error else "Alpha") for error in errors]
    assert values(validated, "error", "title") == expected
