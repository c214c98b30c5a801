"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic
in the component size, the edge count never grows, and no step collects all of a node's neighbours in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.operators.keyed import skew_safe_join, project, summarize
from salesloom.sources.scratch import checkpoint, iterate_until


def find_connected_components(
    pairs: DataFrame, member_col: str, link_col: str
) -> DataFrame:
    """Group the members that share a link, directly or transitively.

    Returns one row per member, with ``group_id`` (the minimum member) and the group's ``members`` and ``links`` counts.
    """
    memberships = checkpoint(project(pairs, node=member_col, link=link_col).distinct())
    anchors = summarize(memberships, ["link"], lesser=F.min("node"))
    edges = (
        skew_safe_join(memberships, anchors, ["link"])
        .filter("node != lesser")
        .select("node", "lesser")
        .distinct()
    )
    endpoints = project(memberships, "node", anchored=F.lit(0)).union(
        project(anchors, node="lesser", anchored=F.lit(1))
    )
    nodes = summarize(endpoints, ["node"], anchored=F.sum("anchored")).join(
        collapse_to_stars(edges), "node", "left"
    )
    labelled = nodes.withColumn("group_id", F.coalesce("lesser", "node"))
    sizes = summarize(
        labelled, ["group_id"], members=F.count("*"), links=F.sum("anchored")
    )
    return skew_safe_join(labelled, sizes, ["group_id"]).select(
        F.col("node").alias(member_col), "group_id", "members", "links"
    )


def collapse_to_stars(edges: DataFrame) -> DataFrame:
    """Rewrite ``node`` -> ``lesser`` edges until each node points only to its component's minimum node."""
    return iterate_until(
        edges, lambda current: _small_star(_large_star(current)), done=_is_star_forest
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, lesser, false) AS (node, points)"
    )
    degrees = summarize(
        endpoints, ["node"], points=F.bool_or("points"), degree=F.count("*")
    )
    return degrees.filter("points AND degree > 1").isEmpty()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return summarize(edges, ["node"], least=F.min("lesser"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, for two hops."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "lesser")
    for _ in range(2):
        edges = skew_safe_join(edges, min_neighbours, ["lesser"], "left").selectExpr(
            "node", "coalesce(least, lesser) AS lesser"
        )
    return edges


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = skew_safe_join(edges, _find_min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "if(lesser = least, node, lesser) AS node", "least AS lesser"
    ).distinct()
