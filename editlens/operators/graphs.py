"""Connected components and PageRank, implemented as iterative joins."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from editlens.frames import aliased_columns
from editlens.operators.joins import ROWS_PER_SALT, broadcast_if_small, salted_join
from editlens.runtime import checkpoint_with_metrics, checkpoint_rows, park

Join = Callable[[DataFrame, DataFrame, str, str], DataFrame]


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``links`` (source, target) with its ``component``.

    The component id is its minimum node. Edges are rewired towards that node by the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which
    collapse even a long chain in a logarithmic number of iterations and never add edges.
    """
    oriented_edges = links.filter("source <> target").selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    links, metrics = checkpoint_with_metrics(oriented_edges, links="count(*)")
    join_fn = salted_join if metrics["links"] > ROWS_PER_SALT else DataFrame.join
    while not _is_forest_of_stars(links):
        links = park(
            _small_star(checkpoint_rows(_large_star(links, join_fn)), join_fn),
            "components",
        )
    root_nodes = links.selectExpr("low AS node", "low AS component").distinct()
    return links.selectExpr("high AS node", "low AS component").unionByName(root_nodes)


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame, join_fn: Join) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("high", "low")
    joined_df = join_fn(links, min_neighbours, "low", "left")
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(links: DataFrame, join_fn: Join) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = join_fn(links, _min_neighbours(links), "high", "inner")
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_forest_of_stars(links: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    endpoints = links.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        *aliased_columns(unsettled="bool_or(points_down) AND count(*) > 1")
    )
    return nodes.filter("unsettled").isEmpty()


def page_rank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over the distinct directed ``links`` (source, target, weight).

    Returns each ``node`` with its ``weight_in``, ``weight_out`` and ``rank``; ranks sum to 1.
    Dangling nodes distribute their rank evenly over all nodes. That contribution and the teleport
    term are the same for every node, so they are tracked as one scalar, ``base_rank``, and each
    iteration is a single join and aggregation. Ranks are broadcast when small enough. Otherwise,
    having both join inputs checkpointed lets adaptive execution handle skew from high-degree nodes.
    """
    links = checkpoint_rows(links)
    endpoints = links.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, inward, outward)"
    )
    nodes, node_metrics = checkpoint_with_metrics(
        endpoints.groupBy("node").agg(
            *aliased_columns(weight_in="sum(inward)", weight_out="sum(outward)")
        ),
        nodes="count(*)",
        bytes="sum(octet_length(node) + 8)",
    )
    if not node_metrics["nodes"]:
        return nodes.withColumn("rank", lit(0.0))
    transition_weights = checkpoint_rows(
        links.join(nodes.withColumnRenamed("node", "source"), "source").selectExpr(
            "source AS node", "target", f"{damping}D * weight / weight_out AS share"
        )
    )

    base_rank = 1 / node_metrics["nodes"]
    inflows = nodes.selectExpr("node", "0D AS inflow")
    for _ in range(iterations):
        next_inflows = (
            transition_weights.join(
                broadcast_if_small(inflows, node_metrics["bytes"]), "node", "left"
            )
            .groupBy(*aliased_columns(node="target"))
            .agg(
                *aliased_columns(
                    inflow=f"{base_rank}D * sum(share) + coalesce(sum(share * inflow), 0)"
                )
            )
        )
        inflows, inflow_metrics = checkpoint_with_metrics(
            next_inflows, total="sum(inflow)"
        )
        base_rank = (1 - inflow_metrics["total"]) / node_metrics["nodes"]
    joined_df = nodes.join(inflows, "node", "left")
    return joined_df.withColumn("rank", zeroifnull("inflow") + base_rank).drop("inflow")
