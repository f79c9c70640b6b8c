"""Assign rows to connected components from per-tile links, without materializing all pairs.

Similarity operators compare *representatives*, each of which stands for a group of exact duplicates. A task
reduces the links in its tile to one *link summary* per representative: the number of rows it links to in that
tile, and one peer in the same component. The summaries yield the same connected components as the full link set.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.working_tables import materialize
from runledger.operators.joins import lookup_join

LINK_SUMMARY_SCHEMA = "representative long, links long, peer long"


class LinkCollector:
    """Union-find and link counts for one tile's representatives. Memory use is independent of the link count."""

    def __init__(self, representatives: np.ndarray, copies: np.ndarray):
        self._representatives = representatives
        self._copies = copies
        self._links = np.zeros(len(copies), np.int64)
        self._roots = np.arange(len(copies))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the representatives at the given indices. Each link must be added only once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        roots = self._roots
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != roots[roots]).any():
                roots[:] = roots[roots]

    def batch(self) -> pa.RecordBatch:
        """Return a ``LINK_SUMMARY_SCHEMA`` row per linked representative, with its component's minimum id as peer."""
        min_ids = self._representatives.copy()
        np.minimum.at(min_ids, self._roots, self._representatives)
        columns = {
            "representative": self._representatives,
            "links": self._links,
            "peer": min_ids[self._roots],
        }
        return pa.record_batch(
            {name: column[self._links > 0] for name, column in columns.items()}
        )


def assign_components(
    df: DataFrame, id_column: str, representatives: DataFrame, link_summaries: DataFrame
) -> DataFrame:
    """Replace the ``digest`` column with ``n_links`` and ``component_id``.

    ``representatives`` maps each ``digest`` to its ``representative`` and number of ``copies``. Rows
    with a null digest have no links.
    """
    link_summaries = materialize(link_summaries, "findings")
    components = connected_components(
        link_summaries.select("representative", "peer")
    ).toDF("representative", "least")
    link_counts = link_summaries.groupBy("representative").agg(
        F.sum("links").alias("links")
    )
    assignments = (
        representatives.join(link_counts, "representative", "left")
        .join(components, "representative", "left")
        .select(
            "digest",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("least", "representative").alias("component_id"),
        )
    )
    singletons = df.filter(F.col("digest").isNull()).withColumns(
        {"n_links": F.lit(0), "component_id": F.col(id_column)}
    )
    return (
        lookup_join(df, assignments, ["digest"], "inner")
        .unionByName(singletons)
        .drop("digest")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, parent)`` rows mapping each non-root id in a two-column edge list to its component's minimum id.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component is a star.
    Each step is a min aggregation and a join, so no task has to collect a node's neighbours.
    """
    node, parent = F.col("node"), F.col("parent")
    edges = edges.select(
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("parent"),
    )
    while not _is_star_forest(
        edges := materialize(edges.filter(node != parent).distinct(), "components")
    ):
        edges = lookup_join(
            edges, _min_parents(edges).toDF("parent", "least"), ["parent"]
        )
        edges = edges.select("node", F.coalesce("least", "parent").alias("parent"))
        edges = lookup_join(edges, _min_parents(edges), ["node"], "inner").select(
            F.when(parent == F.col("least"), node).otherwise(parent).alias("node"),
            F.col("least").alias("parent"),
        )
    return edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, has_parent)"
    )
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("degree"), F.bool_or("has_parent").alias("has_parent")
    )
    return degrees.filter("has_parent AND degree > 1").isEmpty()
