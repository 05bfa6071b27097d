"""Propagate seed values through a graph whose edges are noisy, observed differences."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.operators.joins import union_all
from ledgerwing.sources.scratch import materialize


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each ``(source, target, step, votes)`` edge and its reverse, with ``step`` negated."""
    forward = F.struct("source", "target", "step")
    backward = F.struct(
        F.col("target").alias("source"),
        F.col("source").alias("target"),
        (-F.col("step")).alias("step"),
    )
    return edges.select(F.inline(F.array(forward, backward)), "votes")


def weighted_mode(value_col: str, weight_col: str) -> Column:
    """Return the value from a group's highest-weight row; ties go to the smaller value."""
    return F.max_by(value_col, F.struct(weight_col, -F.col(value_col)))


def propagate_by_vote(
    edges: DataFrame,
    seeds: DataFrame,
    normalize: Callable[[Column], Column] = lambda value: value,
) -> DataFrame:
    """Assign a value to every node reachable from the ``(node, value)`` seeds, breadth-first.

    Each edge adds its ``votes`` to ``value(target) = value(source) + step``, and must be present
    in both directions unless it points to a seed. A node takes the value with the most votes
    from the previous BFS level; ties go to the smaller value. The result has ``node``,
    ``value``, ``ring`` (the BFS level, starting at 1) and the ``votes`` for the chosen value.
    """
    levels = [seeds]
    while True:
        # Edges are bidirectional, so the frontier's visited neighbours are in the last two levels.
        visited = union_all(level.select("node") for level in levels[-2:])
        vote_counts = (
            edges.join(
                levels[-1].select(F.col("node").alias("source"), "value"), "source"
            )
            .withColumnRenamed("target", "node")
            .join(visited, "node", "left_anti")
            .groupBy("node", normalize(F.col("value") + F.col("step")).alias("value"))
            .agg(F.sum("votes").alias("votes"))
        )
        next_level = vote_counts.groupBy("node").agg(
            weighted_mode("value", "votes").alias("value"),
            F.lit(len(levels)).alias("ring"),
            F.max("votes").alias("votes"),
        )
        levels.append(materialize(next_level, "ring"))
        if levels[-1].isEmpty():
            return union_all(levels[1:])
