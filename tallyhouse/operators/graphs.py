"""Iterative graph algorithms for connected components and hierarchy roots at any depth.

For both, the number of iterations is logarithmic in the length of the longest path. Each iteration is
materialized to shared storage, so losing an executor costs at most part of one iteration.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import estimate_size_bytes, with_group_aggregates
from tallyhouse.operators.salting import skew_aware_join
from tallyhouse.workspace import materialize_and_measure


def find_linked_groups(
    memberships_df: DataFrame, member_col: str, link_col: str
) -> DataFrame:
    """Return ``member_col`` and ``group`` for members connected through shared non-null ``link_col`` values.

    Each group is identified by one of its members, and isolated members are omitted. Members sharing a
    value are connected to just one of them, so a frequent value produces a star rather than all pairs.
    """
    anchored_df = with_group_aggregates(
        memberships_df.dropna(subset=[link_col]),
        [link_col],
        F.min(member_col).alias("_anchor"),
    )
    edges_df = anchored_df.select(
        F.col(member_col).alias("a"), F.col("_anchor").alias("b")
    )
    return connected_components(edges_df).toDF(member_col, "group")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` and its component label, ``leader``, given edges with endpoints ``a`` and ``b``.

    Each iteration contracts the graph by merging every node into its lowest-ranked neighbour
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    contractions = []
    edges_df, edge_count = _materialize_valid_edges(edges_df)
    while edge_count:
        min_neighbours_df = _find_min_neighbours(edges_df, len(contractions))
        leaders_df, metrics = materialize_and_measure(
            min_neighbours_df, "leaders", size=estimate_size_bytes(min_neighbours_df)
        )
        for endpoint in ("a", "b"):
            labelled_edges_df = skew_aware_join(
                edges_df,
                leaders_df.toDF(endpoint, "leader"),
                [endpoint],
                table_bytes=metrics["size"],
            )
            edges_df = labelled_edges_df.withColumn(endpoint, F.col("leader")).drop(
                "leader"
            )
        edges_df, edge_count = _materialize_valid_edges(edges_df)
        contractions.append((leaders_df, metrics["size"]))

    labels_df, label_bytes = (
        contractions.pop() if contractions else (edges_df.toDF("node", "leader"), 0)
    )
    for leaders_df, size_bytes in reversed(contractions):
        resolved_df = skew_aware_join(
            leaders_df,
            labels_df.toDF("leader", "final"),
            ["leader"],
            table_bytes=label_bytes,
        )
        labels_df = resolved_df.select(
            "node", F.coalesce("final", "leader").alias("leader")
        )
        label_bytes = size_bytes
    return labels_df


def find_hierarchy_roots(edges_df: DataFrame) -> DataFrame:
    """Return ``node``, ``root``, ``depth`` and ``reaches_cycle``, given one ``parent`` per ``node``.

    The root is the first ancestor without a parent or, if the path reaches a cycle, the cycle's minimum node.
    """
    ancestors_df = _run_pointer_jumping(edges_df)
    columns = [
        "node",
        F.col("ancestor").alias("root"),
        F.col("steps").cast("int").alias("depth"),
    ]
    roots_df = ancestors_df.where(F.col("cycle").isNull()).select(
        *columns, F.lit(False).alias("reaches_cycle")
    )
    cyclic_df = ancestors_df.where(F.col("cycle").isNotNull())
    if cyclic_df.isEmpty():
        return roots_df

    # Removing the outgoing edge of a cycle's minimum node turns the cycle and its descendants into a tree.
    is_cycle_root = F.col("node") == F.col("cycle")
    descendants_df = _run_pointer_jumping(
        cyclic_df.where(~is_cycle_root).select("node", "parent")
    ).select(*columns)
    cycle_roots_df = cyclic_df.where(is_cycle_root).select(
        "node", F.col("node").alias("root"), F.lit(0).alias("depth")
    )
    return roots_df.unionByName(
        descendants_df.unionByName(cycle_roots_df).withColumn(
            "reaches_cycle", F.lit(True)
        )
    )


def _materialize_valid_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    distinct_df = edges_df.where(F.col("a") != F.col("b")).select(*endpoints).distinct()
    materialized_df, metrics = materialize_and_measure(
        distinct_df, "edges", edges=F.count("*")
    )
    return materialized_df, metrics["edges"]


def _find_min_neighbours(edges_df: DataFrame, iteration: int) -> DataFrame:
    # Ordering by name contracts a star in one iteration; a reseeded hash order shortens paths of any shape.
    def build_sort_key(node_col: str) -> Column:
        rank = F.xxhash64(node_col, F.lit(iteration)) if iteration % 2 else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(node_col).alias("node"))

    endpoints_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(build_sort_key("a"), build_sort_key("b")).alias("first"),
    )
    return endpoints_df.groupBy("node").agg(F.min("first")["node"].alias("leader"))


def _run_pointer_jumping(edges_df: DataFrame) -> DataFrame:
    """Double each node's jump distance until it reaches a root or a cycle is detected."""
    state_df = edges_df.select(
        "node",
        "parent",
        F.col("parent").alias("ancestor"),
        F.lit(1).cast("bigint").alias("steps"),
        F.col("node").alias("least"),
        F.lit(None).cast("string").alias("cycle"),
        F.lit(False).alias("arrived"),
    )
    # If two consecutive path segments have the same minimum node, the path has visited that node
    # twice with a full cycle in between, so it is also the cycle's minimum node.
    cycle_root = F.coalesce(
        "cycle",
        "next.cycle",
        F.when(F.col("least") == F.col("next.least"), F.col("least")),
    )
    state_updates = {
        "ancestor": F.coalesce("next.ancestor", "ancestor"),
        "steps": F.col("steps") + F.coalesce("next.steps", F.lit(0)),
        "least": F.least("least", "next.least"),
        "cycle": cycle_root,
        "arrived": F.col("next").isNull()
        | F.col("next.arrived")
        | cycle_root.isNotNull(),
    }
    metrics = {"size": math.inf}
    while True:
        ancestor_state_df = state_df.select(
            F.col("node").alias("ancestor"), F.struct(*state_updates).alias("next")
        )
        next_state_df = skew_aware_join(
            state_df, ancestor_state_df, ["ancestor"], table_bytes=metrics["size"]
        )
        next_state_df = next_state_df.withColumns(state_updates).drop("next")
        unresolved_count = F.count_if(~F.col("arrived"))
        state_df, metrics = materialize_and_measure(
            next_state_df,
            "jumps",
            under_way=unresolved_count,
            size=estimate_size_bytes(next_state_df),
        )
        if not metrics["under_way"]:
            return state_df
