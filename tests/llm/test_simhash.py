"""Tests for SimHash fingerprints, the Gray-order index and connected components."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col

from haulmetry.llm.components import connected_components
from haulmetry.llm.gray_index import IndexLayout, gray_rank, find_near_duplicate_edges
from haulmetry.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from tests.llm.corpus import (
    collect_multiset,
    make_documents,
    make_edge_case_rows,
    place,
    generate_text,
    table,
    with_conflicting_columns,
)

CODES_SCHEMA = pa.schema({"code": pa.int64()})
EDGES_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


def signed(code: int) -> int:
    return code - (code >> 63 << 64)


def reference_hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % (1 << 64)).bit_count()


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_connected_components(edges) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for a, b in edges:
        if b not in components.setdefault(a, {a}):
            merged = components[a] | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_gray_rank_inverts_gray_code(spark):
    ranks = [0, 1, 2, 3, 1000, (1 << 63) - 1, 1 << 63, (1 << 64) - 1]
    codes_df = table(
        spark, CODES_SCHEMA, [(signed(rank ^ rank >> 1),) for rank in ranks]
    )
    assert [
        row[0] for row in codes_df.select(gray_rank(col("code"))).collect()
    ] == list(map(signed, ranks))


@pytest.mark.parametrize(
    "layout, max_distance",
    [(IndexLayout(), 3), (IndexLayout(16, 8), 3), (IndexLayout(70, 5), 6)],
)
def test_index_components_match_all_pairs_comparison(spark, layout, max_distance):
    rng = random.Random(max_distance)
    codes = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(200))]
    for _ in range(700):
        flipped_bits = rng.sample(range(64), max_distance + rng.randint(-1, 1))
        codes.append(rng.choice(codes) ^ sum(1 << bit for bit in flipped_bits))
    codes = sorted({*map(signed, codes), *range(4096, 4096 + 200)})

    edges = find_near_duplicate_edges(
        table(spark, CODES_SCHEMA, zip(codes)), max_distance, layout
    ).collect()
    assert reference_connected_components(edges) == reference_connected_components(
        pair
        for pair in combinations(codes, 2)
        if reference_hamming_distance(*pair) <= max_distance
    )


def test_dense_cluster_produces_spanning_forest_instead_of_all_pairs(spark):
    edges = find_near_duplicate_edges(spark.range(2048).toDF("code"), 3).collect()
    assert len(edges) <= 2 * 2047 and set(
        reference_connected_components(edges).values()
    ) == {0}


@pytest.mark.parametrize("links_per_task", [40, 1_000_000])
def test_components_are_independent_of_edge_partitioning(spark, links_per_task):
    rng = random.Random(1)
    nodes = rng.sample(range(-10_000, 10_000), 400)
    edges = [*pairwise(nodes[:120]), *((nodes[120], leaf) for leaf in nodes[121:220])]
    edges += [tuple(rng.sample(nodes[220:], 2)) for _ in range(100)]
    components_df = connected_components(
        table(spark, EDGES_SCHEMA, edges + edges[:9]), links_per_task
    )
    assert collect_multiset(components_df, "node", "root") == Counter(
        reference_connected_components(edges).items()
    )


def test_very_long_text_does_not_overflow_bit_counters():
    assert fingerprint(b"go " * 200_000, 3) == reference_simhash("go go go")


def test_edge_case_near_duplicate_groups_match_brute_force(spark):
    rows = (
        make_edge_case_rows()
        + [(n, f"{generate_text(n % 4, 400)} {generate_text(n, n)}") for n in range(40)]
        + [(50, generate_text(0, 400).upper())]
    )
    codes = [reference_simhash(text) for _, text in rows]
    roots = reference_connected_components(
        (a, b) for a in codes for b in codes if reference_hamming_distance(a, b) <= 3
    )
    doc_ids_by_root = {
        root: [row[0] for row, code in zip(rows, codes) if roots[code] == root]
        for root in roots.values()
    }
    canonical_ids = {
        root: min(members, key=place) for root, members in doc_ids_by_root.items()
    }
    assert len(canonical_ids) < len(set(codes))

    docs_df = with_conflicting_columns(make_documents(spark, rows))
    expected = Counter(
        (row[0], code, canonical_ids[roots[code]], "extra")
        for row, code in zip(rows, codes)
    )
    assert (
        collect_multiset(
            group_near_duplicates(docs_df),
            "doc_id",
            "fingerprint",
            "component_id",
            "code",
        )
        == expected
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_multiset(
        deduplicated_df, "doc_id"
    ) == Counter(zip(canonical_ids.values()))


def test_empty_table_and_single_document(spark):
    assert group_near_duplicates(make_documents(spark, [])).collect() == []
    assert collect_multiset(
        group_near_duplicates(make_documents(spark, [(4, "x")])), "component_id"
    ) == {(4,): 1}
