"""Check full results against hand-computed values, covering nulls and rounding half away from zero."""

from datetime import date

import pytest

from editlens import schemas
from editlens.operators.changes import validate_changes
from editlens.reports import (
    activity,
    articles,
    feed,
    ingestion,
    quality,
    vandalism,
    volume,
)
from editlens.sources.datasets import StoredTables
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
    values,
)

# Eight non-null byte deltas that sum to -1 (mean -0.125), plus one null.
NINE_EDITS = [
    edit(byte_delta=-4, is_minor=True),
    edit(byte_delta=3, user="Ben", title="Beta", user_is_anon=True),
    *[edit(byte_delta=0)] * 6,
    edit(byte_delta=None, user=None, user_is_anon=None, is_minor=None),
]


def letters(spark, *errors_and_days):
    rows = [
        {"error": error, "ingested_at": at(days=day)} for error, day in errors_and_days
    ]
    return make_df(spark, rows, schemas.DEAD_LETTER)


def test_table_health(spark):
    edits = make_edits_df(
        spark, [edit(ingested_at=at(hours=hour)) for hour in (1, 23, 24)]
    )
    tables = StoredTables(edits, make_edits_df(spark, []), letters(spark, (None, 3)))
    assert sorted_values(quality.table_health(tables)) == [
        ("wiki_bot_edits", 0, None, None, 0),
        ("wiki_dlq", 1, at(days=3), at(days=3), 1),
        ("wiki_edits", 3, at(hours=24), at(hours=1), 2),
    ]


def test_hourly_ingestion(spark):
    extra_edits = [
        edit(window_start=None),
        edit(window_start=at(hours=2), byte_delta=None),
    ]
    assert values(
        ingestion.hourly_ingestion(make_edits_df(spark, NINE_EDITS + extra_edits))
    ) == [
        (at(hours=2), 1, 0, 1, 0, None, None),
        (at(), 9, 1, 7, 1, -0.13, 7),
    ]


def test_bot_vs_human(spark):
    report = activity.bot_vs_human(
        make_edits_df(spark, NINE_EDITS), make_edits_df(spark, [])
    )
    assert sorted_values(report) == [
        ("Bot", 0, 0, None, 0, None, 0, None),
        ("Human", 2, 9, 4.5, 2, -0.13, 1, 11.11),
    ]


def test_null_profile(spark):
    rows = [
        edit(event_id=None, title="", user=None, event_timestamp=None, byte_delta=None),
        edit(event_id="", title=" ", user="", user_is_anon=True),
        *[edit(user_is_anon=None)] * 30,
    ]
    assert values(quality.null_profile(make_edits_df(spark, rows))) == [
        (32, 1, 1, 2, 1, 0, 1, 3.13)
    ]


def test_dlq_errors(spark):
    dead_letters = letters(spark, (None, 4), ("Bad", 3), ("bad", 1), *[("bad", 2)] * 29)
    assert values(quality.dlq_errors(dead_letters)) == [
        ("bad", 30, at(days=1), at(days=2), 93.75),
        ("Bad", 1, at(days=3), at(days=3), 3.13),
        (None, 1, at(days=4), at(days=4), 3.13),
    ]


def test_top_articles(spark):
    gamma_edits = [edit(title="Gamma", byte_delta=delta) for delta in (1, 0, 0, 0)]
    rows = [*NINE_EDITS, *gamma_edits, edit(namespace=1), edit(namespace=None)]
    assert values(articles.top_articles(make_edits_df(spark, rows), limit=2)) == [
        ("Alpha", 8, 1, 4, -0.6, 1, 0),
        ("Gamma", 4, 1, 1, 0.3, 0, 1),
    ]


def test_trending_articles(spark):
    counts = {
        ("Alpha", 0): 2,
        ("Beta", 0): 2,
        ("Alpha", 1): 2,
        ("Beta", 1): 3,
        ("Beta", 3): 1,
    }
    rows = [
        edit(title=title, event_timestamp=at(days=day))
        for (title, day), count in counts.items()
        for _ in range(count)
    ]
    report = articles.trending_articles(
        make_edits_df(spark, [*rows, edit(event_timestamp=None)])
    )
    assert sorted_values(report) == [
        (date(2026, 1, 5), "Alpha", 1, 2, 0, 2),
        (date(2026, 1, 5), "Beta", 2, 2, 0, 2),
        (date(2026, 1, 6), "Beta", 1, 3, 2, 1),
        (date(2026, 1, 8), "Beta", 1, 1, 0, 1),
    ]


def test_volume_anomalies(spark):
    midnight_counts = [2, 2, 2, 4, 5, 0, 1]
    rows = [
        edit(event_timestamp=at(days=d))
        for d, n in enumerate(midnight_counts)
        for _ in range(n)
    ]
    report = volume.volume_anomalies(make_edits_df(spark, rows))
    assert report.count() == 6 * 24 + 1
    assert sorted_values(report.filter("status <> 'normal'")) == [
        (at(days=4), 5, 2.0, "surge"),
        (at(days=5), 0, 2.0, "drop"),
    ]


def test_redelivery_audit(spark):
    redelivered = edit(window_start=at(hours=1), ingested_at=at(hours=2), comment=None)
    no_id = edit(event_id=None, window_start=None)
    human_edits = make_edits_df(
        spark, [edit(), redelivered, no_id, no_id, edit(event_id="once")]
    )
    assert sorted_values(
        quality.redelivery_audit(human_edits, make_edits_df(spark, [edit()]))
    ) == [
        ("1", 2, 1, 2, 2, at(minutes=65), at(hours=2)),
        (None, 2, 0, 0, 1, at(minutes=65), at(minutes=65)),
    ]


def test_activity_totals(spark):
    human_edits = make_edits_df(
        spark, [edit(byte_delta=-5), edit(namespace=None, user=None)]
    )
    totals = activity.activity_totals(
        human_edits, make_edits_df(spark, [edit(byte_delta=None)])
    )
    assert totals.count() == 16
    metrics = ("total_edits", "unique_editors", "unique_pages", "total_churn")
    all_dates_totals = totals.filter("all_dates")
    assert sorted_values(
        all_dates_totals, "editor_type", "namespace", "all_namespaces", *metrics
    ) == [
        ("Bot", 0, False, 1, 1, 1, None),
        ("Bot", None, True, 1, 1, 1, None),
        ("Human", 0, False, 1, 1, 1, 5),
        ("Human", None, False, 1, 0, 1, 20),
        ("Human", None, True, 2, 1, 1, 25),
        (None, 0, False, 2, 1, 1, 5),
        (None, None, False, 1, 0, 1, 20),
        (None, None, True, 3, 1, 1, 25),
    ]


def test_classify_bots(spark):
    user_flags = [
        ("Ada", True),
        ("Ada", ""),
        ("Ada", None),
        ("Ada", ABSENT),
        ("Abbott", ABSENT),
        ("", 1),
    ]
    raw_changes = make_changes_df(
        spark, [delivery(change(user=user, bot=flag)) for user, flag in user_flags]
    )
    assert sorted_values(feed.classify_bots(raw_changes)) == [
        ("Abbott", 1, True, 0, 0, 1),
        ("Ada", 4, False, 1, 2, 1),
    ]


def test_payload_field_profile(spark):
    payloads = [
        '{"a": 1, "b": null}',
        '{"a": 1.5}',
        '{"a": 1, "a": "last"}',
        "{}",
        "[]",
        None,
    ]
    deliveries = [
        delivery(payload, delay=delay) for delay, payload in enumerate(payloads)
    ]
    assert sorted_values(
        feed.payload_field_profile(make_changes_df(spark, deliveries))
    ) == [
        ("a", "number", 2, at(minutes=65), at(minutes=66), 50.0),
        ("a", "string", 1, at(minutes=67), at(minutes=67), 25.0),
        ("b", "null", 1, at(minutes=65), at(minutes=65), 25.0),
    ]


def test_validate_changes(spark):
    payloads = [
        change(title=" "),
        change(title=0, user=ABSENT),
        change(timestamp=None),
        None,
    ]
    validated = validate_changes(
        make_changes_df(spark, [delivery(payload) for payload in payloads])
    )
    flags = ("is_valid", "missing_title", "missing_timestamp", "missing_user")
    assert values(validated.orderBy("delivery_id"), *flags) == [
        (True, False, False, False),
        (False, True, False, True),
        (False, False, True, False),
        (False, True, True, True),
    ]


def test_run_log_audit(spark):
    states = [(0, "failed"), (0.5, "success"), (1, "success"), (3, None)]
    runs = [
        {"execution_time": at(hours=hour), "state": state} for hour, state in states
    ]
    human_edits = make_edits_df(spark, [edit(), edit(window_start=None)])
    bot_edits = make_edits_df(spark, [edit(), edit(window_start=at(hours=2))])
    audit = ingestion.run_log_audit(
        human_edits, bot_edits, make_df(spark, runs, schemas.LOAD_RUN)
    )
    assert sorted_values(audit) == [
        (at(), 2, 1, 2, "loaded"),
        (at(hours=1), 1, 1, 0, "success without rows"),
        (at(hours=2), 0, 0, 1, "rows without success"),
        (at(hours=3), 1, 0, 0, "not loaded"),
    ]


def test_vandalism_rule_accuracy(spark):
    labeled_deltas = [
        (-6000, True),
        (-6000, False),
        (-600, True),
        (20, True),
        (-6000, None),
    ]
    edits = [
        edit(revision_id=n, byte_delta=delta)
        for n, (delta, _) in enumerate(labeled_deltas)
    ]
    label_rows = [
        {"revision_id": n, "reviewed_at": at(), "is_vandalism": label}
        for n, (_, label) in enumerate(labeled_deltas)
    ]
    labels = make_df(spark, label_rows, schemas.PATROL_LABEL)
    assert sorted_values(
        vandalism.vandalism_rule_accuracy(make_edits_df(spark, edits), labels)
    ) == [
        (0, 1, 1, pytest.approx(66.67), pytest.approx(66.67)),
        (3, 2, 1, 50.0, pytest.approx(33.33)),
        (None, 1, 1, 75.0, 100.0),
    ]
