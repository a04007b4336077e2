"""Test the physical plan properties that jobs need to scale to large tables."""

import re

import pytest

from editlens.catalogue import QUERIES
from editlens.operators.dedup import IncomingEdits
from editlens.plans.publishing import analytics_reports, notebook_reports
from editlens.sources.datasets import read_edits, read_stored_tables
from tests.builders import edit, make_edits_df


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def capture_plan(query, mode="formatted"):
        (
            QUERIES[query](spark, sample_dir) if isinstance(query, str) else query
        ).explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_published_reports_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, plan_of
):
    tables = read_stored_tables(spark, sample_dir)
    for name, report_df in (
        analytics_reports(tables) | notebook_reports(tables)
    ).items():
        assert not re.search(
            "Python|Arrow|Cartesian|NestedLoop", plan_of(report_df)
        ), name


@pytest.mark.parametrize(
    ("query", "pushed", "unread"),
    [
        ("vandalism_risk", "LessThan(byte_delta,-500)", "normalized_title"),
        ("edit_wars", "EqualTo(namespace,0)", "event_timestamp"),
        ("rolling_volume", "IsNotNull(event_timestamp)", "title"),
        ("unpack_pages", "EqualTo(http_status,200)", "request_cursor"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    plan_of, query, pushed, unread
):
    plan = plan_of(query)
    assert pushed in re.search("PushedFilters: .*", plan)[0]
    assert unread not in re.search("ReadSchema: .*", plan)[0]


def test_small_load_uses_id_range_pushdown_and_broadcast_join(
    spark, sample_dir, plan_of
):
    incoming_df = make_edits_df(
        spark, [edit(event_id=event_id) for event_id in ("41", "43", "", "None", None)]
    )
    plan = plan_of(IncomingEdits(incoming_df).copies_in(read_edits(spark, sample_dir)))
    pushed_filters = re.search("PushedFilters: .*", plan)[0]
    assert (
        "And(GreaterThanOrEqual(event_id,41),LessThanOrEqual(event_id,43))"
        in pushed_filters
    )
    assert "BroadcastHashJoin LeftSemi" in plan


@pytest.mark.parametrize(
    "query", ["raw_to_vandalism_report", "dlq_malformed", "unpack_pages"]
)
def test_json_is_parsed_once_regardless_of_filters(plan_of, query):
    plan = plan_of(query)
    # A page is reparsed only if it contains a decimal number, to preserve the number's formatting.
    conditional_parses = re.findall(r"CASE WHEN RLIKE\(body.*? THEN .*?parseJson", plan)
    assert len(conditional_parses) == (query == "unpack_pages")
    assert plan.count("parseJson") - len(conditional_parses) == 1


def test_routing_avoids_shuffle_and_stays_under_jit_method_size_limit(plan_of):
    assert "Exchange" not in plan_of("enrich_edits")
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of("enrich_edits", "codegen")
    )
    assert max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize(
    ("query", "reduction"),
    [
        ("dedup_latest", r"partial_max\(struct"),
        ("trending_articles", r"row_number\(\), 20, Partial"),
        ("top_articles", "TakeOrderedAndProject"),
    ],
)
def test_plan_uses_map_side_reduction(plan_of, query, reduction):
    assert re.search(reduction, plan_of(query))
