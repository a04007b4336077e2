"""Compare sketch-based estimates with exact results."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from editlens.reports import estimates, queries
from editlens.reports.duckdb_sql import ALL_EDITS
from tests.builders import sorted_values, values
from tests.comparison import run_duckdb


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def stored(data_dir, columns, condition):
    return run_duckdb(f"SELECT {columns} FROM {ALL_EDITS} WHERE {condition}", data_dir)[
        1
    ]


def test_distinct_counts_are_exact_below_sketch_capacity(spark, data_dir):
    daily_edits = defaultdict(list)
    columns = 'editor_type, event_timestamp::DATE, "user", title'
    for editor_type, day, *user_and_title in stored(
        data_dir, columns, "event_timestamp IS NOT NULL"
    ):
        daily_edits[editor_type, day].append(user_and_title)

    def count_distinct(editor_type, end_date, num_days):
        dates = [end_date - timedelta(offset) for offset in range(num_days)]
        pairs = [
            pair for day in dates for pair in daily_edits.get((editor_type, day), [])
        ]
        return len({user for user, _ in pairs} - {None}), len(
            {title for _, title in pairs}
        )

    expected = [
        (*key, len(rows), *count_distinct(*key, 1), *count_distinct(*key, 7))
        for key, rows in daily_edits.items()
    ]
    assert sorted_values(queries.approx_daily_reach(spark, data_dir)) == sorted(
        expected
    )


def test_sketches_at_capacity_have_bounded_size_and_error_and_ignore_duplicates(spark):
    edits = spark.range(200_000).selectExpr(
        "string(id) AS title",
        "string(id div 4) AS user",
        "TIMESTAMP_NTZ '2026-01-05' + make_dt_interval(id % 2) AS event_timestamp",
    )
    distinct_counts = []
    for df in (edits, edits.union(edits).repartition(5)):
        sketches = estimates.daily_reach_sketches(df, df.limit(0))
        weekly_reach = estimates.reach_between(
            sketches, date(2026, 1, 5), date(2026, 1, 11)
        )
        distinct_counts += values(weekly_reach, "editors", "pages")
    assert (
        distinct_counts[0]
        == distinct_counts[1]
        == pytest.approx((50_000, 200_000), rel=0.03)
    )
    assert max(map(len, values(sketches, "pages"))) < 140_000


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = defaultdict(list)
    columns = "editor_type, namespace, byte_delta"
    for *key, delta in stored(data_dir, columns, "byte_delta IS NOT NULL"):
        groups[tuple(key)].append(delta)
    result = queries.approx_delta_quantiles(spark, data_dir).collect()
    assert len(result) == len(groups)
    for row in result:
        deltas = sorted(groups[row.editor_type, row.namespace])
        assert row.total_edits == len(deltas)
        for name, quantile in estimates.QUANTILES.items():
            ranks = [rank for rank, delta in enumerate(deltas, 1) if delta == row[name]]
            rank_error = min(abs(rank - quantile * len(deltas)) for rank in ranks)
            assert rank_error <= 0.001 * len(deltas) + 1


def assert_hot_titles(result, counts, min_share):
    total = counts.total()
    reported = {row.title: row for row in result.collect()}
    assert {
        title for title, count in counts.items() if count >= min_share * total
    } <= reported.keys()
    for title, row in reported.items():
        assert counts[title] >= min_share * total / 2
        assert abs(row.estimated_edits - counts[title]) <= min_share * total / 2
        assert row.article_edits == total


def test_approx_hot_titles_are_within_error_bounds(spark, data_dir):
    titles = stored(data_dir, "title", "editor_type = 'Human' AND namespace = 0")
    counts = Counter(title for (title,) in titles)
    assert_hot_titles(queries.approx_hot_titles(spark, data_dir), counts, 0.001)


def test_finds_title_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    title_expr = """CASE WHEN id % 1000 = 0 THEN 'at the share' WHEN id % 2500 = 1 THEN 'below half'
                    WHEN id % 3 = 0 THEN '' ELSE string(id) END AS title"""
    edits = spark.range(300_000, numPartitions=6).selectExpr(
        title_expr, "0 AS namespace"
    )
    counts = Counter(edits.toArrow()["title"].to_pylist())
    assert_hot_titles(estimates.hot_titles(edits), counts, 0.001)
