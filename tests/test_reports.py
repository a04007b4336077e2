"""Test report thresholds and boundary conditions on datasets small enough to verify by hand."""

from datetime import date, timedelta

from editlens import schemas
from editlens.reports import (
    activity,
    articles,
    editors,
    quality,
    reverts,
    vandalism,
    volume,
)
from editlens.reports.adhoc import run_sql
from editlens.reports.ingestion import ingestion_gaps, ingestion_lag
from editlens.sources.datasets import StoredTables
from tests.builders import at, edit, make_edits_df, make_df, sorted_values, values


def test_segments_are_computed_over_all_editors_before_limit(spark):
    rows = [
        edit(user=user) for count, user in enumerate("edcba", 1) for _ in range(count)
    ]
    rows += [edit(user=None), edit(user_is_anon=True), edit(user_is_anon=None)]
    expected = [
        (1, "a", "Power Editor"),
        (2, "b", "Power Editor"),
        (3, "c", "Active Editor"),
        (4, "d", "Casual Editor"),
        (5, "e", "Infrequent Editor"),
    ]
    for limit in (3, None):
        report_df = editors.editor_segments(make_edits_df(spark, rows), limit)
        assert values(report_df, "rank", "user", "editor_segment") == expected[:limit]


def test_editor_is_inactive_in_a_week_without_any_edits(spark):
    rows = [
        edit(event_timestamp=at(days=6, hours=23)),
        edit(event_timestamp=at(days=14)),
    ]
    assert sorted_values(editors.editor_segment_moves(make_edits_df(spark, rows))) == [
        (date(2026, 1, 12), "Power Editor", "Inactive", 1),
        (date(2026, 1, 19), "Inactive", "Power Editor", 1),
    ]


def test_edit_war_scores_and_statuses(spark):
    histories = {
        "war": ("aaa", [4000, -4000, 0]),
        "just contested": ("aaa", [500, -500, 0]),
        "just normal": ("abc", [150, -150, 0]),
        "shrinking": ("aaa", [-10, -10, -10]),
        "no net effect": ("aaa", [-1, -1, -1]),
        "too few": ("aa", [4000, -4000]),
    }
    rows = [
        edit(title=title, user=user, byte_delta=delta)
        for title, history in histories.items()
        for user, delta in zip(*history)
    ]
    rows += [edit(title="talk", namespace=1)] * 3
    report_df = articles.edit_wars(make_edits_df(spark, rows), limit=None)
    assert values(report_df, "title", "edit_war_score", "article_status") == [
        ("war", 8000.0, "High Risk — Edit War"),
        ("just contested", 1000.0, "Contested"),
        ("just normal", 100.0, "Normal"),
        ("shrinking", -3.33, "Single Editor"),
        ("no net effect", None, "Single Editor"),
    ]


def test_burst_window_start_is_exclusive_and_ties_resolve_to_earliest(spark):
    rows = [
        edit(event_timestamp=at(minutes=minute))
        for minute in (0, 30, 60, 61, 300, 301, 302)
    ]
    bursts_df = articles.edit_war_bursts(
        make_edits_df(spark, rows), span=timedelta(hours=1)
    )
    assert values(bursts_df, "first_edit", "last_edit", "total_edits") == [
        (at(minutes=30), at(minutes=61), 3)
    ]


def test_vandalism_thresholds_are_exclusive(spark):
    rows = [
        *(edit(byte_delta=delta, user_is_anon=True) for delta in (-500, -501)),
        *(edit(byte_delta=delta, is_minor=True) for delta in (-1000, -1001)),
        *(edit(byte_delta=delta) for delta in (-5000, -5001)),
        edit(
            byte_delta=-5001,
            user_is_anon=True,
            is_minor=True,
            comment="\t\N{NO-BREAK SPACE}",
        ),
        edit(byte_delta=-2000, user_is_anon=None, is_minor=None, comment=""),
    ]
    report_df = vandalism.vandalism_risk(make_edits_df(spark, rows))
    assert values(report_df, "byte_delta", "risk_score", "risk_level") == [
        (-5001, 8, "CRITICAL"),
        (-5001, 3, "HIGH"),
        (-1001, 2, "MEDIUM"),
        (-501, 2, "MEDIUM"),
    ]


def test_null_comment_increases_risk_score_only_in_brief_report(spark):
    edits_df = make_edits_df(spark, [edit(byte_delta=-5001, comment=None)])
    assert values(vandalism.vandalism_risk(edits_df), "risk_score", "comment") == [
        (3, None)
    ]
    assert values(
        vandalism.vandalism_risk_brief(edits_df), "risk_score", "comment"
    ) == [(4, None)]


def test_prior_edits_are_strictly_earlier(spark):
    deletion = edit(byte_delta=-600, event_timestamp=at(hours=1))
    rows = [edit(), edit(), edit(event_timestamp=at(hours=1)), deletion, deletion]
    rows += [deletion | {"user": None}, deletion | {"user": "ada"}]
    signals_df = vandalism.vandalism_signals(make_edits_df(spark, rows))
    assert sorted_values(signals_df, "prior_edits") == [0, 2, 2, None]


def test_unmapped_namespaces_remain_separate_rows(spark):
    edits_df = make_edits_df(
        spark, [edit(namespace=namespace) for namespace in (6, 100, 118, None)]
    )
    names = values(activity.namespace_breakdown(edits_df), "namespace_name")
    assert names == ["File", "Portal", "Other", "Other"]
    assert (
        values(activity.namespace_breakdown_brief(edits_df), "namespace_name")
        == ["Other"] * 4
    )


def test_dedup_audit_counts_ids_and_duplicate_rate_counts_rows(spark):
    edits_df = make_edits_df(
        spark, [edit(event_id=event_id) for event_id in ("a", "a", "a", "b", None)]
    )
    empty_df = make_edits_df(spark, [])
    assert values(quality.dedup_audit(edits_df, empty_df)) == [
        ("wiki_edits", 3, 2, 3, 1),
        ("wiki_bot_edits", 0, 0, None, 0),
    ]
    assert values(quality.duplicate_rate(edits_df, empty_df)) == [
        ("wiki_edits", 5, 2, 3, 60.0),
        ("wiki_bot_edits", 0, 0, 0, None),
    ]


def test_rolling_window_spans_six_rows_and_is_computed_before_limit(spark):
    rows = [
        edit(event_timestamp=at(hours=hour)) for hour in (0, 0, 1, 1, 2, 3, 4, 5, 20)
    ]
    edits_df = make_edits_df(spark, rows)
    assert values(volume.rolling_volume(edits_df, limit=1)) == [
        (at(hours=20), 1, 7, 1.17)
    ]
    assert values(volume.rolling_volume(edits_df, limit=None))[-1] == (at(), 2, 2, 2.0)


def test_ingestion_gap_counts_failed_and_missing_runs(spark):
    edits_df = make_edits_df(
        spark, [edit(window_start=at(hours=hour)) for hour in (0, 1, 5)]
    )
    runs = [
        {"execution_time": at(hours=hour), "state": "failed"} for hour in (2, 2.5, 5)
    ]
    gaps_df = ingestion_gaps(edits_df, make_df(spark, runs, schemas.LOAD_RUN))
    assert values(gaps_df) == [(at(hours=2), at(hours=5), 3, 2, 2)]


def test_lag_percentiles_are_not_interpolated(spark):
    rows = [
        edit(event_timestamp=at(), ingested_at=at(seconds=lag)) for lag in range(1, 21)
    ]
    report_df = ingestion_lag(make_edits_df(spark, rows), make_edits_df(spark, []))
    assert values(report_df) == [("wiki_edits", date(2026, 1, 5), 20, 0, 10, 19, 20)]


def make_edit_history(*edit_specs):
    return [
        edit(event_timestamp=at(minutes=minute), user=user, byte_delta=delta)
        for minute, user, delta in edit_specs
    ]


def test_reverts_require_consecutive_edits_but_repairs_do_not(spark):
    human_df = make_edits_df(
        spark,
        make_edit_history((0, "a", -900), (1, "b", 5), (2, "c", 900), (3, "a", -900)),
    )
    bot_df = make_edits_df(spark, make_edit_history((2, "Bot", 900), (3, "Bot", 900)))
    assert values(reverts.revert_pairs(human_df, bot_df), "user", "reverted_user") == [
        ("a", "Bot")
    ]
    repairs_df = reverts.deletion_repair_times(human_df, bot_df)
    assert sorted_values(repairs_df, "deleted_at", "repaired_by", "repair_seconds") == [
        (at(), "Bot", 120),
        (at(minutes=3), None, None),
    ]


def test_fourth_revert_within_a_day_is_a_breach(spark):
    rows = make_edit_history(*((i, "ab"[i % 2], 10 * (-1) ** i) for i in range(8)))
    pairs_df = reverts.revert_pairs(
        make_edits_df(spark, rows), make_edits_df(spark, [])
    )
    assert values(reverts.revert_limit_breaches(pairs_df)) == [
        ("Alpha", "b", at(minutes=7), 4)
    ]


def test_run_sql_binds_named_parameters(spark):
    edits_df = make_edits_df(spark, [edit(user="O'Hara"), edit()])
    tables = StoredTables(edits_df, edits_df, make_df(spark, [], schemas.DEAD_LETTER))
    result_df = run_sql(
        tables, "SELECT count(*) AS n FROM wiki_edits WHERE user = :who", who="O'Hara"
    )
    assert values(result_df, "n") == [1]
