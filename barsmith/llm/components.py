"""Compute the connected components of an edge list by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step increases the
edge count or collects a document's neighbours: a high-degree node costs one map-side minimum and a skewed join
that Spark can split.
"""

from __future__ import annotations

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.steps import stored
from barsmith.sources.folders import materialize


@stored
def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its ``component_id``, the smallest id reachable through edges ``(doc_id, other_id)``.

    Edges are undirected and may contain duplicates. Documents with only self-loops are omitted.
    """
    links = _canonicalize_edges(links)
    for step in cycle((_small_star, _large_star)):
        nodes = materialize(_aggregate_neighbourhoods(links), "nodes")
        if nodes.filter("n_below > 0 AND n_links > 1").isEmpty():
            return nodes.select("doc_id", F.col("smallest").alias("component_id"))
        links = _canonicalize_edges(step(links, nodes))


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger to its smaller id, and deduplicate."""
    endpoints = (
        F.greatest("doc_id", "other_id").alias("high"),
        F.least("doc_id", "other_id").alias("low"),
    )
    return materialize(
        links.filter("doc_id != other_id").select(*endpoints).distinct(), "links"
    )


def _aggregate_neighbourhoods(links: DataFrame) -> DataFrame:
    symmetric_links = links.selectExpr(
        "stack(2, high, low, low, high) AS (doc_id, other_id)"
    )
    return symmetric_links.groupBy("doc_id").agg(
        F.min(F.least("doc_id", "other_id")).alias("smallest"),
        F.count_if(F.col("other_id") < F.col("doc_id")).alias("n_below"),
        F.count("*").alias("n_links"),
    )


def _large_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id in its neighbourhood, including itself."""
    return links.join(nodes, F.col("low") == F.col("doc_id")).selectExpr(
        "high AS doc_id", "smallest AS other_id"
    )


def _small_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_id = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = links.join(nodes, F.col("high") == F.col("doc_id"))
    return joined.select(source_id.alias("doc_id"), F.col("smallest").alias("other_id"))


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest index reachable from each node through edges ``left[i]-right[i]``. Runs within one task."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
