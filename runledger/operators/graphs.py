"""Iterative traversals of graphs stored as DataFrames.

Both algorithms use path doubling, so a chain of length n takes about log2(n) iterations. Each iteration
is materialized to the shared working directory, so losing an executor only reruns tasks from that iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators.joins import lookup_join
from runledger.workspace import materialize_with_metrics


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return ``(node, root, depth)`` for ``(node, parent)`` rows. Nodes must be unique.

    A node whose parent is null or missing from ``nodes`` is its own root. Nodes in a cycle and their
    descendants have no root and are omitted.
    """
    parent_lookup = nodes.select(
        F.col("node").alias("parent"), F.col("parent").isNull().alias("parent_is_root")
    )
    child_nodes = lookup_join(
        nodes.filter(F.col("parent").isNotNull()), parent_lookup, ["parent"]
    )
    is_orphan = F.col("parent_is_root").isNull()
    pointers = child_nodes.select(
        "node",
        F.when(is_orphan, F.col("node")).otherwise(F.col("parent")).alias("root"),
        (~is_orphan).cast("int").alias("depth"),
        (is_orphan | F.col("parent_is_root")).alias("settled"),
    )
    resolved_dfs = []
    while True:
        pointers, metrics = materialize_with_metrics(
            pointers,
            "ancestors",
            settled=F.count_if("settled"),
            open=F.count_if(~F.col("settled")),
        )
        resolved_dfs.append(pointers.filter("settled"))
        # Nodes resolve in order of increasing depth, so if an iteration resolves none, only cycles remain.
        if not (metrics["settled"] and metrics["open"]):
            break
        ancestors = _union([*resolved_dfs[:-1], pointers]).toDF(
            "root", "next_root", "next_depth", "next_settled"
        )
        pointers = lookup_join(
            pointers.filter(~F.col("settled")), ancestors, ["root"], "inner"
        ).select(
            "node",
            F.col("next_root").alias("root"),
            (F.col("depth") + F.col("next_depth")).alias("depth"),
            F.col("next_settled").alias("settled"),
        )
    root_nodes = nodes.filter(F.col("parent").isNull())
    root_rows = root_nodes.select(
        "node", F.col("node").alias("root"), F.lit(0).alias("depth")
    )
    return root_rows.unionByName(_union(resolved_dfs).drop("settled"))


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return all-pairs shortest paths as ``(source, target, hops)`` from ``(source, target)`` edges, excluding self-paths."""
    direct_paths = edges.filter(F.col("source") != F.col("target")).select(
        "source", "target", F.lit(1).alias("hops")
    )
    new_paths = direct_paths.distinct()
    max_hops = 1
    path_dfs = []
    while True:
        new_paths, metrics = materialize_with_metrics(
            new_paths, "paths", longest=F.count_if(F.col("hops") == max_hops)
        )
        path_dfs.append(new_paths)
        known_paths = _union(path_dfs)
        if not metrics["longest"]:
            return known_paths
        # Any new shortest path of up to 2 * max_hops is a path of exactly max_hops followed by a known path.
        frontier = new_paths.filter(F.col("hops") == max_hops).select(
            "source", F.col("target").alias("via")
        )
        new_paths = (
            frontier.join(known_paths.withColumnRenamed("source", "via"), "via")
            .filter(F.col("source") != F.col("target"))
            .groupBy("source", "target")
            .agg((F.min("hops") + max_hops).alias("hops"))
            .join(known_paths, ["source", "target"], "left_anti")
        )
        max_hops *= 2


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
