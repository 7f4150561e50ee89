"""Connected components by iterative graph contraction.

In each iteration, every node picks the lowest-ranked of itself and its neighbours as its leader,
and the edges are rewritten to connect the leaders. With a new pseudo-random ranking each time, the
graph shrinks by a constant factor per iteration (Bögeholz et al., "In-database connected component
analysis", ICDE 2020). A chain of n nodes therefore takes about log n iterations, and the total cost
is a small multiple of the first. Each iteration is written to shared storage, so losing an executor
only requires rerunning one task.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, stack, struct, xxhash64

from cupel.operators.skew import (
    HotKeys,
    find_hot_keys,
    salted_left_join,
    get_hot_key_min_rows,
)
from cupel.sources.workspace import Workspace, materialize, scratch_space


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has a neighbour, with its ``component`` (minimum node ID) and component ``size``.

    ``edges`` has two columns of the same type. Edge direction and duplicates are ignored.
    """
    with scratch_space(edges.sparkSession, "components") as scratch:
        roots_df = materialize(_find_roots(edges.toDF("node", "other"), scratch))
    components_df = roots_df.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return salted_left_join(roots_df, components_df, ["leader"]).drop("leader")


def _find_roots(edges: DataFrame, scratch: Workspace) -> DataFrame:
    """Map each connected ``node`` to the final ``leader`` (root) of its component."""
    levels: list[tuple[DataFrame, HotKeys]] = []
    for iteration in count():
        edges, edge_count = _persist_symmetric_edges(edges, scratch)
        if levels and edge_count == 0:
            break
        hot_keys = (
            find_hot_keys(edges, ["node"])
            if edge_count > get_hot_key_min_rows(edges.sparkSession)
            else HotKeys()
        )
        leaders_df = scratch.keep(_choose_leaders(edges, iteration))
        levels.append((leaders_df, hot_keys))
        for _ in range(2):
            edges = (
                salted_left_join(edges, leaders_df, ["node"], hot=hot_keys)
                .select("other", "leader")
                .toDF("node", "other")
            )

    # Propagate roots from the smallest graph back to the original. Only a high-degree node can lead
    # many nodes, so each level's hot keys also apply to this join.
    roots_df, _ = levels.pop()
    for leaders_df, hot_keys in reversed(levels):
        joined_df = salted_left_join(
            leaders_df, roots_df.toDF("leader", "root"), ["leader"], hot=hot_keys
        )
        roots_df = joined_df.select("node", coalesce("root", "leader").alias("leader"))
    return roots_df


def _persist_symmetric_edges(
    edges: DataFrame, scratch: Workspace
) -> tuple[DataFrame, int]:
    both_directions = stack(lit(2), "node", "other", "other", "node").alias(
        "node", "other"
    )
    distinct_df = (
        edges.filter(col("node") != col("other")).select(both_directions).distinct()
    )
    observation = Observation()
    persisted_df = scratch.keep(
        distinct_df.observe(observation, F.count("*").alias("links"))
    )
    return persisted_df, observation.get["links"]


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def rank_key(node_col: str) -> Column:
        # Edges usually point to a group's minimum node, so natural order resolves most in the first iteration.
        # A string seed lets later iterations reuse the same generated code.
        rank = xxhash64(lit(str(iteration)), node_col) if iteration else lit(0)
        return struct(rank.alias("rank"), col(node_col).alias("node"))

    return edges.groupBy("node").agg(
        least(rank_key("node"), F.min(rank_key("other")))["node"].alias("leader")
    )
