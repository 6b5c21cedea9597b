"""Connected components by randomised contraction.

Implements the algorithm from Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). Each iteration merges every node into its neighbour with the lowest random priority,
which shrinks the graph by a constant factor. The number of iterations is therefore logarithmic
even for a long chain, and each iteration is cheaper than the previous one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns
from crewtally.skewsafe.joins import lookup_join
from crewtally.sources.scratch import materialize_as_table


def group_linked_nodes(
    memberships: DataFrame, node: str, link: str, group: str
) -> DataFrame:
    """Group nodes that share a link value, directly or transitively.

    The ``node`` and ``link`` columns must not contain nulls. Returns ``node`` and ``group``, where
    ``group`` is the smallest node in the connected component. Isolated nodes are excluded.
    """
    members = memberships.selectExpr(f"{node} AS node", f"{link} AS link").distinct()
    # Linking every member to one hub gives the same components as generating all pairs.
    hub = F.min(_priority_key("node", seed=0))["node"]
    hubs = (
        members.groupBy("link")
        .agg(*alias_columns(other=hub, size="count(*)"))
        .filter("size > 1")
    )
    components = connected_components(lookup_join(members, hubs, ["link"], "inner"))
    return components.selectExpr(f"node AS {node}", f"component AS {group}")


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of a (``node``, ``other``) edge list.

    Returns each ``node`` and its ``component``, identified by the component's smallest node.
    Isolated nodes are excluded.
    """
    labels = materialize_as_table(_label_components(edges))
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return lookup_join(labels, component_ids, ["label"]).select("node", "component")


def _label_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in the edge list a ``label`` shared by its connected component."""
    levels = []
    edges = materialize_as_table(_deduplicate_edges(edges))
    while not edges.isEmpty():
        # Use each seed for two iterations so that a merge target can absorb its new neighbours.
        levels.append(_find_merge_targets(edges, seed=len(levels) // 2))
        edges = materialize_as_table(
            _deduplicate_edges(_relabel_edges(edges, levels[-1]))
        )

    labels = edges.selectExpr("node", "other AS label")
    for level in reversed(levels):
        final_labels = labels.selectExpr("node AS label", "label AS final")
        labels = lookup_join(level, final_labels, ["label"]).selectExpr(
            "node", "coalesce(final, label) AS label"
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    endpoint_exprs = ("least(node, other) AS node", "greatest(node, other) AS other")
    return edges.filter("node <> other").selectExpr(*endpoint_exprs).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's ``label`` to the lowest-priority node among itself and its neighbours."""
    candidates = edges.select(
        F.explode(F.array("node", "other")).alias("end"),
        F.least(_priority_key("node", seed), _priority_key("other", seed)).alias(
            "offer"
        ),
    )
    return candidates.groupBy(F.col("end").alias("node")).agg(
        *alias_columns(label="min(offer).node")
    )


def _priority_key(node: str, seed: int) -> Column:
    """Build a (priority, node) struct whose minimum identifies the lowest-priority node."""
    return F.expr(
        f"named_struct('priority', xxhash64({seed:d}, {node}), 'node', {node})"
    )


def _relabel_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    partly_relabelled = lookup_join(edges, targets, ["node"]).selectExpr(
        "other AS node", "label AS other"
    )
    return lookup_join(partly_relabelled, targets, ["node"]).selectExpr(
        "other AS node", "label AS other"
    )
