"""Connected components by randomised contraction (Bögeholz et al., 2020).

Each round contracts every node into the minimum node of its closed neighbourhood, under a new
random ordering. The graph shrinks by a constant fraction per round, so even long chains converge
in few rounds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelmill.llm.frames import join_skewed, materialise
from pixelmill.sources.folders import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ``component`` of each ``node`` linked to another in the two-column ``edges``.

    A component is identified by one of its nodes. Every round is materialised in ``scratch``.
    """
    edges = _deduplicate_edges(edges.toDF("a", "b"), scratch)
    parents_by_round = []
    while not edges.isEmpty():
        parents_by_round.append(
            materialise(_choose_parents(edges, len(parents_by_round)), scratch)
        )
        for _ in ("a", "b"):
            endpoints = edges.toDF("node", "other")
            joined = join_skewed(
                endpoints, parents_by_round[-1], ["node"], "degree", "other"
            )
            edges = joined.select("other", "parent")
        edges = _deduplicate_edges(edges.toDF("a", "b"), scratch)
    labels = (
        parents_by_round.pop().select("node", "parent") if parents_by_round else edges
    ).toDF("node", "component")
    for parents in reversed(parents_by_round):
        labels = _propagate_labels(labels, parents, scratch)
    return labels


def _deduplicate_edges(edges, scratch):
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialise(canonical_edges.distinct(), scratch)


def _choose_parents(edges, round_no):
    # Order by node id in the first round: edges often point to their group's smallest node, and
    # such groups then contract immediately.
    def sort_key(column):
        priority = F.xxhash64(column, F.lit(round_no)) if round_no else F.lit(0)
        return F.struct(priority.alias("draw"), F.col(column).alias("node"))

    min_endpoint = F.least(sort_key("a"), sort_key("b")).alias("first")
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), min_endpoint)
    return endpoints.groupBy("node").agg(
        F.min("first")["node"].alias("parent"), F.count("*").alias("degree")
    )


def _propagate_labels(labels, parents, scratch):
    """Assign each node its parent's label; a parent with no remaining edges uses its own id."""
    parent_labels = parents.join(labels.hint("merge"), "node", "left").selectExpr(
        "node AS parent", "nvl(component, node) AS component", "degree"
    )
    children = parents.select("node", "parent")
    joined = join_skewed(
        children, materialise(parent_labels, scratch), ["parent"], "degree", "node"
    )
    return joined.select("node", "component")
