"""Distributed connected components for graphs that do not fit on a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.operators.skew import attach
from labelflow.sources.storage import checkpoint


def _node_priority(node_col: str, iteration: int) -> Column:
    """Order nodes by id to contract stars in one step, or by hash every third iteration to shorten long chains."""
    return (
        F.xxhash64(node_col, F.lit(iteration))
        if iteration % 3 == 2
        else F.col(node_col)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the endpoints of ``(a, b)`` edges. A component's id is one of its nodes.

    Each iteration maps every node to the first-ranked among itself and its neighbours, then contracts the edges.
    The number of iterations is logarithmic in the size of the largest component, and each starts from a checkpoint.
    """
    mappings = []
    edges = checkpoint(edges.toDF("a", "b"))
    while not mappings or not edges.isEmpty():
        neighbours = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        neighbours = neighbours.select(
            "node", F.explode(F.array("a", "b")).alias("target")
        )
        mapping = checkpoint(
            neighbours.groupBy("node").agg(
                F.min_by("target", _node_priority("target", len(mappings)))
            )
        )
        mappings.append(mapping)
        mapped = attach(
            attach(edges, mapping.toDF("a", "new_a"), "a"),
            mapping.toDF("b", "new_b"),
            "b",
        )
        contracted = mapped.filter("new_a != new_b").selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = checkpoint(contracted.distinct())

    components = mappings.pop()
    while mappings:
        joined = attach(
            mappings.pop().toDF("node", "target"),
            components.toDF("target", "component"),
            "target",
        )
        components = checkpoint(
            joined.select("node", F.coalesce("component", "target"))
        )
    return components.toDF("node", "component")
