"""A hierarchical Gray-order index for finding all 64-bit codes within a small Hamming distance of each other.

Codes that are adjacent in Gray order share most of their leading bits. Consecutive codes are grouped into a *page*,
and consecutive pages or nodes into a parent node. Each node stores two bitmasks: ``ones`` has the bits set in all
of its codes and ``zeros`` the bits set in none. If two nodes' masks conflict on a bit, every pair of their codes
differs in that bit. Conflicts can only increase further down the tree, so a node pair with too many is pruned
along with its descendants.

The codes are indexed twice, the second time with their halves swapped. A near-duplicate pair has at most half of its
differing bits in one of the halves, so each index can prune on its leading half at half the distance threshold.

Spark sorts the codes, builds the levels above the pages and traverses them with joins. A task then traverses the
levels within one pair of pages, so its work is bounded no matter how densely the codes cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bitwise_not,
    col,
    collect_list,
    explode,
    expr,
    lit,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from haulmetry.llm.arrays import Batches
from haulmetry.llm.components import union_sets
from haulmetry.sources.scratch import materialize

_HALF_BITS = 32
_PAGE_FANOUT = 4
_NODE_PAIRS_PER_BATCH = 4096

_Level = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class IndexLayout:
    """The number of codes per page and of children per node above the pages. Neither affects the result."""

    page_size: int = 4096
    fanout: int = 64


def find_near_duplicate_edges(
    codes_df: DataFrame, max_distance: int, layout: IndexLayout = IndexLayout()
) -> DataFrame:
    """Return edges (``a``, ``b``) that span each connected component of near-duplicate ``code`` values.

    The full set of near-duplicate pairs is never emitted. Each pair of pages clusters its codes with union-find and
    emits an edge from each code to the first code in its cluster.
    """
    pages_df, num_nodes = _build_pages(codes_df, layout.page_size)
    levels = [pages_df]
    while num_nodes > 1:
        levels.append(_build_parent_level(levels[-1], layout.fanout))
        num_nodes = -(-num_nodes // layout.fanout)

    root_df = levels.pop()
    pairs_df = root_df.select(
        "swapped", col("content").alias("left"), col("content").alias("right")
    )
    for level_df in reversed(levels):
        pairs_df = _lookup_nodes(
            _find_candidate_child_pairs(pairs_df, max_distance), level_df
        )

    def find_page_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for swapped, left, right in zip(*batch.columns):
                a, b = _find_spanning_edges(
                    left.values.to_numpy(), right.values.to_numpy(), max_distance
                )
                yield pa.record_batch(
                    {"swapped": pa.repeat(swapped, len(a)), "a": a, "b": b}
                )

    edges_df = pairs_df.mapInArrow(find_page_edges, "swapped boolean, a long, b long")
    return edges_df.select(
        *(
            _swap_halves_if(col("swapped"), col(endpoint)).alias(endpoint)
            for endpoint in "ab"
        )
    )


def gray_rank(code: Column) -> Column:
    """Return a code's rank in the reflected Gray sequence. The sequence is cyclic, so a signed sort is safe."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code


def _swap_halves_if(condition: Column, code: Column) -> Column:
    return when(
        condition,
        shiftleft(code, _HALF_BITS).bitwiseOR(shiftrightunsigned(code, _HALF_BITS)),
    ).otherwise(code)


def _build_pages(codes_df: DataFrame, page_size: int) -> tuple[DataFrame, int]:
    """Return the pages as nodes with ids in Gray order, and an exclusive upper bound on those ids."""
    variants_df = codes_df.select(
        "code", explode(array(lit(False), lit(True))).alias("swapped")
    )
    ranked_df = variants_df.withColumn(
        "code", _swap_halves_if(col("swapped"), col("code"))
    )
    ranked_df = ranked_df.withColumn("rank", gray_rank(col("code")))
    sorted_df = ranked_df.repartitionByRange("swapped", "rank").sortWithinPartitions(
        "swapped", "rank"
    )

    # The low 33 bits of monotonically_increasing_id() are the row number within the partition.
    page_index = expr(
        f"(monotonically_increasing_id() & {(1 << 33) - 1}) div {page_size}"
    )
    indexed_df = sorted_df.withColumns(
        {"part": spark_partition_id().cast("long"), "place": page_index}
    )
    pages_df = indexed_df.groupBy("swapped", "part", "place").agg(
        bit_and("code").alias("ones"),
        bit_and(bitwise_not("code")).alias("zeros"),
        sort_array(collect_list(struct("rank", "code")))["code"].alias("content"),
    )
    pages_df = materialize(pages_df)
    num_partitions, max_pages = (
        1 + (max_id or 0)
        for max_id in pages_df.agg(F.max("part"), F.max("place")).first()
    )
    return (
        pages_df.withColumn("node", col("part") * max_pages + col("place")),
        num_partitions * max_pages,
    )


def _build_parent_level(level_df: DataFrame, fanout: int) -> DataFrame:
    return (
        level_df.groupBy("swapped", expr(f"node div {fanout}").alias("parent"))
        .agg(
            bit_and("ones").alias("ones"),
            bit_and("zeros").alias("zeros"),
            collect_list(struct("node", "ones", "zeros")).alias("content"),
        )
        .withColumnRenamed("parent", "node")
    )


def _find_candidate_child_pairs(pairs_df: DataFrame, max_distance: int) -> DataFrame:
    """Return the node ids of the child pairs that remain after pruning, with each unordered pair listed once."""
    left = col("child")

    def is_candidate(right: Column) -> Column:
        conflicts = (
            left["ones"]
            .bitwiseAND(right["zeros"])
            .bitwiseOR(left["zeros"].bitwiseAND(right["ones"]))
        )
        prefix_distance = bit_count(shiftrightunsigned(conflicts, _HALF_BITS))
        within_distance = (prefix_distance <= max_distance // 2) & (
            bit_count(conflicts) <= max_distance
        )
        return within_distance & (left["node"] <= right["node"])

    children_df = pairs_df.select("swapped", "right", explode("left").alias("child"))
    right_ids = explode(F.filter("right", is_candidate)["node"])
    return children_df.select(
        "swapped", left["node"].alias("left_node"), right_ids.alias("right_node")
    )


def _lookup_nodes(pairs_df: DataFrame, level_df: DataFrame) -> DataFrame:
    """Join pairs of node ids to ``level_df``, replacing each id with that node's content."""
    for side in ("left", "right"):
        nodes_df = level_df.select(
            "swapped", col("node").alias(f"{side}_node"), col("content").alias(side)
        )
        pairs_df = pairs_df.join(nodes_df, ["swapped", f"{side}_node"])
    return pairs_df.select("swapped", "left", "right")


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    codes = np.concatenate([left, right])
    roots = np.arange(len(codes))
    right_offset = 0 if np.array_equal(left, right) else len(left)
    for a, b in _find_near_pairs(
        left.view(np.uint64), right.view(np.uint64), max_distance
    ):
        roots = union_sets(roots, a, b + right_offset)
    non_root_indices = np.flatnonzero(roots != np.arange(len(codes)))
    return codes[non_root_indices], codes[roots[non_root_indices]]


def _find_near_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of near-duplicate pairs by traversing both page trees in bounded batches of node pairs."""
    height = 1
    while _PAGE_FANOUT**height < max(len(left), len(right)):
        height += 1
    left_levels = _build_page_tree(left, height)
    right_levels = _build_page_tree(right, height)

    stack = [(height - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        a_ones, a_zeros = (mask[a][:, :, None] for mask in left_levels[level])
        b_ones, b_zeros = (mask[b][:, None, :] for mask in right_levels[level])
        conflicts = (a_ones & b_zeros) | (a_zeros & b_ones)
        prefix_distance = np.bitwise_count(conflicts >> _HALF_BITS)
        pair, i, j = np.nonzero(
            (prefix_distance <= max_distance // 2)
            & (np.bitwise_count(conflicts) <= max_distance)
        )
        a, b = a[pair] * _PAGE_FANOUT + i, b[pair] * _PAGE_FANOUT + j
        if level == 0:
            yield a, b
            continue
        for start in range(0, len(a), _NODE_PAIRS_PER_BATCH):
            batch_slice = slice(start, start + _NODE_PAIRS_PER_BATCH)
            stack.append((level - 1, a[batch_slice], b[batch_slice]))


def _build_page_tree(codes: np.ndarray, height: int) -> list[_Level]:
    """Build each level's bitmasks bottom-up, with one row per parent. Padding entries conflict with every code."""
    padding = np.full(_PAGE_FANOUT**height - len(codes), np.iinfo(np.uint64).max)
    ones = np.concatenate([codes, padding])
    zeros = np.concatenate([~codes, padding])
    levels = []
    for _ in range(height):
        levels.append((ones.reshape(-1, _PAGE_FANOUT), zeros.reshape(-1, _PAGE_FANOUT)))
        ones, zeros = (np.bitwise_and.reduce(mask, axis=1) for mask in levels[-1])
    return levels
