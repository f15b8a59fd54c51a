"""Cluster near duplicates into connected components, using links found by separate tasks.

Exact duplicates are collapsed into one *node*. Instead of emitting every matching pair, a task emits one row per linked
node, with its link count and the smallest node in its task-local component.
"""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnotnull,
    isnull,
    struct,
    when,
    zeroifnull,
)

from loadcast.llm.corpus import ColumnBatch
from loadcast.operators.joins import join_large, look_up
from loadcast.sources.workspace import materialize, stage

LINK_SUMMARY_SCHEMA = "node long, root long, links long"


def collapse_duplicates(df: DataFrame, *shared_columns: str) -> DataFrame:
    """Collapse exact duplicates into one ``node`` per ``digest``, with a ``copies`` count and the ``shared_columns``.

    The input must also have ``row`` and ``id`` columns. ``first`` identifies the duplicate with the smallest id, nulls
    last. Rows with a null digest are excluded.
    """
    first_row = F.min(struct(isnull("id").alias("unnamed"), "id", "row")).alias("first")
    shared_aggs = [first(column).alias(column) for column in shared_columns]
    grouped = df.filter(isnotnull("digest")).groupBy("digest")
    return stage(
        grouped.agg(
            F.min("row").alias("node"),
            count("*").alias("copies"),
            first_row,
            *shared_aggs,
        )
    )


def summarise_links(
    nodes: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> ColumnBatch:
    """Summarise links as ``LINK_SUMMARY_SCHEMA`` rows. ``left`` and ``right`` index into the ascending ``nodes``."""
    link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    is_linked = link_counts > 0
    return {
        "node": nodes[is_linked],
        "root": nodes[root[is_linked]],
        "links": link_counts[is_linked].astype(np.int64),
    }


def summarise_link_batches(
    nodes: np.ndarray,
    copies: np.ndarray,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> ColumnBatch:
    """Run :func:`summarise_links` incrementally, one batch at a time, for links that do not all fit in memory."""
    indices = np.arange(len(nodes))
    root, link_counts = indices, np.zeros(len(nodes))
    for left, right in batches:
        link_counts += np.bincount(left, copies[right], len(nodes)) + np.bincount(
            right, copies[left], len(nodes)
        )
        unmerged = root[left] != root[right]
        merged = summarise_links(
            indices, copies, root[left[unmerged]], root[right[unmerged]]
        )
        root_map = indices.copy()
        root_map[merged["node"]] = merged["root"]
        root = root_map[root]
    is_linked = link_counts > 0
    return {
        "node": nodes[is_linked],
        "root": nodes[root[is_linked]],
        "links": link_counts[is_linked].astype(np.int64),
    }


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to the smallest node in its component, given edges from ``node`` to a smaller ``root``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Neighbours are pre-aggregated to their minimum before any shuffle, and high-degree nodes are salted
    in the joins.
    """

    def with_parent(df: DataFrame, join_key: str, salt_column: str) -> DataFrame:
        parents = (
            df.groupBy("node")
            .agg(F.min("root").alias("parent"))
            .toDF(join_key, "parent")
        )
        return look_up(df, parents, [join_key], [salt_column])

    edges = materialize(edges.filter("node != root").select("node", "root").distinct())
    while not _is_star_forest(edges):
        large_star = with_parent(edges, "root", "node").select(
            "node", coalesce("parent", "root").alias("root")
        )
        relinked_node = when(col("root") == col("parent"), col("node")).otherwise(
            col("root")
        )
        joined = with_parent(materialize(large_star), "node", "root")
        edges = materialize(
            joined.select(
                relinked_node.alias("node"), col("parent").alias("root")
            ).distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either only incoming edges or a single outgoing edge and no others."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return not degrees.filter("points = 1 AND edges > 1").count()


def assign_components(
    df: DataFrame, nodes: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``is_first`` (true for one row per component) to every row of ``df``."""
    summaries = materialize(summaries)
    link_counts = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_with_counts = join_large(
        nodes.select("node", "digest", "copies", "first"), link_counts, ["node"], "left"
    )
    members = materialize(
        join_large(nodes_with_counts, connected_components(summaries), ["node"], "left")
        .withColumns(
            {
                "root": coalesce("root", "node"),
                "n_links": zeroifnull("links") + col("copies") - 1,
            }
        )
        .filter("n_links > 0")
        .select("digest", "root", "first", "n_links")
    )
    representatives = members.groupBy("root").agg(F.min("first").alias("first"))
    components = look_up(
        members.drop("first"), representatives, ["root"], ["digest"]
    ).drop("root")
    labelled = look_up(df.filter(isnotnull("digest")), components, ["digest"], ["row"])
    return labelled.unionByName(
        df.filter(isnull("digest")), allowMissingColumns=True
    ).select(
        *df.columns,
        zeroifnull("n_links").alias("n_links"),
        coalesce("first.id", "id").alias("component_id"),
        (coalesce("first.row", "row") == col("row")).alias("is_first"),
    )
