"""Distributed connected components, using union-find within partitions and graph contraction across them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    size,
    sort_array,
)

from haulmetry.llm.arrays import Batches
from haulmetry.llm.lanes import salted_join, salt_bucket, salt_bitmask
from haulmetry.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` of the edges (``a``, ``b``) with its ``root``, the smallest node in its component.

    Self-loops are ignored. Each task runs union-find on its partition of the edges. A node assigned different roots
    in different partitions connects those roots, producing a smaller graph that is solved recursively. When node ids
    are randomly ordered, as hashes are, the graph shrinks geometrically.
    """
    oriented_df = edges_df.filter("a != b").select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    )
    deduped_df = materialize(oriented_df.distinct())
    num_partitions = math.ceil(deduped_df.count() / edges_per_task)
    if num_partitions == 0:
        return deduped_df.toDF("node", "root")

    local_roots_df = deduped_df.repartition(num_partitions, "a").mapInArrow(
        _find_local_roots, "node long, root long"
    )
    nodes_df = materialize(
        local_roots_df.groupBy("node").agg(
            sort_array(collect_set("root")).alias("roots")
        )
    )
    min_roots_df = nodes_df.select(
        "node", col("roots")[0].alias("via"), salt_bucket("node")
    )
    multi_root_df = nodes_df.filter(size("roots") > 1)
    if multi_root_df.isEmpty():
        return min_roots_df.select("node", col("via").alias("root"))

    contracted_edges_df = multi_root_df.select(
        explode("roots").alias("a"), col("roots")[0].alias("b")
    )
    global_roots_df = connected_components(
        contracted_edges_df, edges_per_task
    ).withColumnRenamed("node", "via")
    resolved_df = salted_join(
        min_roots_df,
        global_roots_df.join(min_roots_df.groupBy("via").agg(salt_bitmask()), "via"),
        ["via"],
        "left",
    )
    return materialize(
        resolved_df.select("node", coalesce("root", "via").alias("root"))
    )


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets containing each ``a[i]`` and ``b[i]``. ``roots`` maps each element to the minimum of its set."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _find_local_roots(batches: Batches) -> Iterator[pa.RecordBatch]:
    edges = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if edges:
        nodes, endpoint_indices = np.unique(np.concatenate(edges), return_inverse=True)
        roots = union_sets(np.arange(len(nodes)), *endpoint_indices.reshape(-1, 2).T)
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})
