"""Aggregate the links found by each task into link counts and connected components.

A group of ``m`` near-duplicates has about ``m * m / 2`` links. These are never shuffled: each task
emits one row per linked node, with its link count and the smallest node reachable from it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.operators.lookup import join_lookup
from scoutline.sources.scratch import materialize

LINK_SUMMARY_SCHEMA = "node long, parent long, n_links long"

# Clean up a search's large shuffle files, which are not needed once the result is materialized.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def summarize_links(
    nodes: np.ndarray, row_counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Reduce links, given as indices into ascending ``nodes``, to ``LINK_SUMMARY_SCHEMA`` rows.

    Each node represents ``row_counts`` rows, and links to it are weighted by that count.
    """
    n_links = np.bincount(left, row_counts[right], len(nodes))
    n_links += np.bincount(right, row_counts[left], len(nodes))
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
        left, right = root[left], root[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    summary = {
        "node": nodes,
        "parent": nodes[root],
        "n_links": n_links.astype(np.int64),
    }
    return pa.table({name: column[n_links > 0] for name, column in summary.items()})


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-root node with ``component_id``, the smallest node in its component.

    Each edge points from ``node`` to a smaller ``parent``. Every iteration links a node's other
    parents to its smallest one, then points the node at its grandparent (pointer jumping), halving
    path lengths. Iterations use only aggregations and lookup joins, never collect adjacency lists,
    and are each materialized.
    """
    while True:
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("low")), "lowest"
        )
        grandparents = min_parents.select(
            F.col("node").alias("low"), F.col("low").alias("lower")
        )
        shortcut_edges = join_lookup(min_parents, grandparents, ["low"]).select(
            "node",
            F.coalesce("lower", "low").alias("parent"),
            F.col("lower").isNotNull().alias("moved"),
        )
        relinked_edges = (
            join_lookup(edges, min_parents, ["node"])
            .where(F.col("parent") != F.col("low"))
            .selectExpr("parent AS node", "low AS parent", "true AS moved")
            .distinct()
        )
        edges = materialize(shortcut_edges.unionByName(relinked_edges), "edges")
        if edges.where("moved").isEmpty():
            return edges.select("node", F.col("parent").alias("component_id"))


def resolve_classes(duplicate_groups: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return each group's ``digest`` with the ``n_links`` and ``component_id`` of its members.

    A group consists of ``copies`` exact duplicates, all linked to each other. It is represented in
    the summaries by its smallest id, ``node``.
    """
    summaries = materialize(summaries, "links")
    link_counts = summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(summaries.where(F.col("parent") < F.col("node")))
    return (
        duplicate_groups.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "digest",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "node").alias("component_id"),
        )
    )
