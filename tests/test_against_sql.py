"""Compare every exact query with its DuckDB reference SQL on sample, edge-case and empty data."""

import importlib
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from editlens.catalogue import QUERIES
from tests.comparison import assert_matches_sql

APPROXIMATE_OR_ML_QUERIES = {
    "approx_daily_reach",
    "approx_delta_quantiles",
    "approx_hot_titles",
    "bot_behaviour_model",
    "editor_clusters",
    "vandalism_model",
    "volume_forecast",
}

ORDERED_QUERIES = {
    "dlq_errors",
    "edit_wars",
    "editor_segments",
    "editor_segments_brief",
    "hourly_ingestion",
    "hourly_ingestion_brief",
    "namespace_breakdown",
    "namespace_breakdown_brief",
    "raw_to_vandalism_report",
    "rolling_volume",
    "top_articles",
    "vandalism_risk",
    "vandalism_risk_brief",
}


def compare(spark, name: str, data_dir: str) -> None:
    query = QUERIES[name]
    sql_module = importlib.import_module(
        query.__module__.replace(".queries", ".duckdb_sql")
    )
    reference_sql = getattr(sql_module, name.upper())
    assert_matches_sql(
        query(spark, data_dir), reference_sql, data_dir, ordered=name in ORDERED_QUERIES
    )


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark) -> dict[str, Future]:
    """Run the selected comparisons on one dataset concurrently, as each mostly waits for results."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(compare, spark, name, data_dir) for name in query_names
        }


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in APPROXIMATE_OR_ML_QUERIES]
)
def test_query_matches_duckdb_sql(comparisons, name):
    comparisons[name].result()
