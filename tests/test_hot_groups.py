"""Compare skew-handling operators with brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from editlens import schemas
from editlens.operators import dedup, graphs, ordering
from editlens.operators.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    salted_join,
)
from editlens.operators.ordering import (
    GREATEST,
    LEAST,
    SUM,
    with_running_aggregate,
    with_rank,
)
from editlens.reports.reverts import revert_pairs
from tests.awkward import generate_edge_case_tables
from tests.builders import at, edit, make_edits_df, make_df, sorted_values, values

pytestmark = pytest.mark.usefixtures("as_if_large")

ITEM = schemas.record(key=schemas.TEXT, place=schemas.INTEGER, value=schemas.INTEGER)
EDGE = schemas.record(source=schemas.TEXT, target=schemas.TEXT, weight=schemas.INTEGER)


@pytest.fixture(autouse=True)
def slice_small_groups_too(monkeypatch):
    monkeypatch.setattr(ordering, "SMALL_GROUP", 10)


def make_skewed_items():
    """Generate rows with two hot keys (one null), many rare keys and a long run of null values."""
    rng = Random(5)
    keys = [None] * 30 + ["m"] * 45 + list("abcdefghijklnopqrstuvwxyz")
    return [
        {
            "key": rng.choice(keys),
            "place": position,
            "value": (
                None if 100 < position < 450 else rng.choice([None, *range(-20, 20)])
            ),
        }
        for position in range(600)
    ]


@pytest.mark.parametrize(
    ("fold", "combine", "nothing"),
    [(SUM, sum, 0), (GREATEST, max, None), (LEAST, min, None)],
    ids=["sum", "greatest", "least"],
)
def test_running_aggregate_over_preceding_rows(spark, fold, combine, nothing):
    items = make_skewed_items()
    values_by_key = defaultdict(list)
    expected = []
    for item in items:
        preceding = values_by_key[item["key"]]
        expected.append((item["place"], combine(preceding) if preceding else nothing))
        if item["value"] is not None:
            preceding.append(item["value"])
    df = make_df(spark, items, ITEM)
    result = with_running_aggregate(
        df, "before", fold, "value", keys=["key"], order=["place"]
    )
    assert sorted_values(result, "place", "before") == expected


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_rank_and_group_size(spark, keys):
    items = make_skewed_items()
    groups = [item["key"] if keys else "all" for item in items]
    expected = [
        (position, groups[position:].count(group), groups.count(group))
        for position, group in enumerate(groups)
    ]
    ranked = with_rank(make_df(spark, items, ITEM), keys=keys, order=[desc("place")])
    assert sorted_values(ranked, "place", "rank", "group_size") == expected


def make_revert_chain(title, num_edits):
    """Build a chain of edits that each revert the previous one, with every row duplicated."""
    return 2 * [
        edit(title=title, event_timestamp=at(minutes=n), byte_delta=(-1) ** n)
        for n in range(num_edits)
    ]


def test_revert_pairs_shuffles_once_without_skew_and_splits_hot_title(spark, capsys):
    unskewed_rows = [
        row for title in range(40) for row in make_revert_chain(str(title), 5)
    ]
    empty_bot_edits = make_edits_df(spark, [])
    revert_pairs(make_edits_df(spark, unskewed_rows), empty_bot_edits).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("ExistingRDD")) == (1, 0)

    reverts = revert_pairs(
        make_edits_df(spark, unskewed_rows + make_revert_chain("hot", 100)),
        empty_bot_edits,
    )
    assignments = values(
        reverts.withColumn("task", spark_partition_id()), "title", "task"
    )
    rows_per_partition = Counter(
        partition_id for title, partition_id in assignments if title == "hot"
    )
    assert (len(assignments), rows_per_partition.total()) == (40 * 4 + 99, 99)
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark, how):
    df = make_df(spark, make_skewed_items(), ITEM)
    lookup = df.filter("key > 'c'").groupBy("key").count()
    salted = salted_join(df, lookup, "key", how, rows_per_salt=20)
    assert sorted_values(salted) == sorted_values(df.join(lookup, "key", how))
    assignments = values(
        salted.withColumn("task", spark_partition_id()), "key", "count", "task"
    )
    rows_per_partition = Counter(
        partition_id for key, _, partition_id in assignments if key == "m"
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def test_broadcasts_only_within_size_threshold(spark):
    df = spark.range(3)
    assert broadcast_if_small(df, MAX_BROADCAST_BYTES + 1) is df
    assert broadcast_if_small(df, MAX_BROADCAST_BYTES) is not df


@pytest.mark.parametrize("broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_merge_matches_full_rewrite_with_or_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(dedup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = generate_edge_case_tables()["wiki_edits"]
    existing = dedup.latest_per_event(make_edits_df(spark, rows[100:]))
    incoming = dedup.IncomingEdits(make_edits_df(spark, rows[:100]))
    expected = dedup.latest_per_event(make_edits_df(spark, rows))
    merged, unmatched = incoming.merged_with(existing)
    assert sorted_values(merged.unionByName(unmatched)) == sorted_values(expected)

    existing_ids, incoming_ids = (
        {row["event_id"] for row in batch} for batch in (rows[100:], rows[:100])
    )
    assert (
        set(values(incoming.copies_in(existing), "event_id"))
        == existing_ids & incoming_ids
    )


def make_edges_df(spark, edges):
    return make_df(spark, [dict(zip(EDGE.names, edge)) for edge in edges], EDGE)


def brute_force_components(edges):
    neighbours = defaultdict(set)
    for source, target in edges:
        if source != target:
            neighbours[source].add(target)
            neighbours[target].add(source)
    components = {}
    for root in sorted(neighbours):
        frontier = {root} - components.keys()
        while frontier:
            components |= dict.fromkeys(frontier, root)
            frontier = (
                set().union(*(neighbours[node] for node in frontier))
                - components.keys()
            )
    return sorted(components.items())


def test_connected_components_with_long_chain_hub_duplicate_edges_and_self_loop(spark):
    nodes = Random(2).sample([f"n{i}" for i in range(120)], 120)
    edges = list(zip(nodes, nodes[1:])) + [("zhub", f"spoke{i}") for i in range(30)]
    edges += [("", "x"), ("x", ""), ("x", ""), ("alone", "alone")]
    result = graphs.connected_components(make_edges_df(spark, edges))
    assert sorted_values(result) == brute_force_components(edges)


def test_connected_components_with_salted_joins(spark, monkeypatch):
    monkeypatch.setattr(graphs, "ROWS_PER_SALT", 1)
    edges = [("zhub", f"spoke{i}") for i in range(30)] + [("a", "b")]
    result = graphs.connected_components(make_edges_df(spark, edges))
    assert sorted_values(result) == brute_force_components(edges)


def test_page_rank_with_weights_cycle_and_dangling_node(spark):
    edges = [
        ("a", "b", 3),
        ("a", "c", 1),
        ("b", "a", 1),
        ("c", "dead end", 2),
        ("start", "a", 1),
    ]
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight

    def update_ranks(ranks, _):
        dangling_share = sum(
            rank for node, rank in ranks.items() if not out_weights[node]
        ) / len(ranks)
        contributions = dict.fromkeys(ranks, dangling_share)
        for source, target, weight in edges:
            contributions[target] += ranks[source] * weight / out_weights[source]
        return {
            node: 0.15 / len(ranks) + 0.85 * value
            for node, value in contributions.items()
        }

    initial_ranks = dict.fromkeys(["a", "b", "c", "dead end", "start"], 1 / 5)
    *_, expected = accumulate(range(3), update_ranks, initial=initial_ranks)
    result = graphs.page_rank(make_edges_df(spark, edges), iterations=3)
    assert dict(values(result, "node", "rank")) == pytest.approx(expected, rel=1e-12)
