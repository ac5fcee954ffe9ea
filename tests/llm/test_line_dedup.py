"""Tests for patience diff and cross-document deduplication of line blocks."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise, product

from hypothesis import given
from hypothesis import strategies as st

from haulmetry.llm.blocks import BlockFinder
from haulmetry.llm.line_dedup import remove_repeated_blocks
from haulmetry.llm.patience import Aligner
from tests.llm.corpus import (
    collect_multiset,
    make_documents,
    make_edge_case_rows,
    generate_lines,
    with_conflicting_columns,
)


def longest_common_length(a, b) -> int:
    row = [0] * (len(b) + 1)
    for a_item in a:
        prev_row, row = row, [0]
        for j, b_item in enumerate(b):
            row.append(
                prev_row[j] + 1 if a_item == b_item else max(row[-1], prev_row[j + 1])
            )
    return row[-1]


def find_shared_lines(earlier, later, min_chars: int = 50) -> set[int]:
    """Return the line indices of ``later`` in blocks shared with ``earlier``, checking every pair of start positions."""
    shared_indices = set()
    for a, b in product(range(len(earlier)), range(len(later))):
        length = 0
        while (
            a + length < len(earlier)
            and b + length < len(later)
            and earlier[a + length] == later[b + length]
        ):
            length += 1
        if sum(map(len, later[b : b + length])) >= min_chars:
            shared_indices.update(range(b, b + length))
    return shared_indices


def run_line_dedup(spark, lines_by_doc: dict[int, list[str]], **options) -> dict:
    docs_df = make_documents(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in lines_by_doc.items()]
    )
    return {
        row.doc_id: row for row in remove_repeated_blocks(docs_df, **options).collect()
    }


@given(st.text("abcdefgh", max_size=14), st.text("abcdefgh", max_size=14))
def test_common_blocks_match_and_are_ordered_in_both_sequences(base, other):
    blocks = Aligner(base).common_blocks(other)
    assert all(
        other[start : start + length] == base[base_start : base_start + length]
        for start, base_start, length in blocks
    )
    assert all(a[0] + a[2] <= b[0] and a[1] + a[2] <= b[1] for a, b in pairwise(blocks))


@given(
    st.lists(st.integers(0, 20), unique=True), st.lists(st.integers(0, 20), unique=True)
)
def test_unique_lines_are_aligned_optimally(base, other):
    assert sum(
        length for *_, length in Aligner(base).common_blocks(other)
    ) == longest_common_length(base, other)


def test_unique_lines_anchor_adjacent_repeated_lines():
    assert Aligner("p}}A}q}B}r").common_blocks("x}A}y}B}}z") == [(1, 2, 3), (5, 6, 3)]


@given(
    *[st.lists(st.sampled_from([b"", b"a", b"b", b"cc", b"dddd"]), max_size=12)] * 2,
    st.integers(0, 6),
)
def test_finds_all_shared_blocks_in_either_document(base, other, min_chars):
    def get_keys_and_lengths(lines):
        return [b"#" + line for line in lines], list(map(len, lines))

    for in_base, pair in ((False, (base, other)), (True, (other, base))):
        spans = BlockFinder(*get_keys_and_lengths(base), min_chars).shared(
            *get_keys_and_lengths(other), in_base
        )
        assert {i for span in spans for i in range(*span)} == find_shared_lines(
            *pair, min_chars
        )


def test_removes_duplicate_blocks_regardless_of_line_layout_in_first_document(spark):
    header, footer, repeated_in_earlier, repeated_in_later, *unique_lines = (
        generate_lines(1, 20, 20)
    )
    notice_lines = [
        "The first half of a short notice",
        "and the second half of the same",
    ]
    lines_by_doc = {
        1: [footer, unique_lines[0], header],
        2: [header, unique_lines[1], footer],
        3: [header, unique_lines[2], unique_lines[3], footer],
        4: [unique_lines[4], repeated_in_earlier, repeated_in_earlier, unique_lines[5]],
        5: [unique_lines[6], repeated_in_earlier, unique_lines[7]],
        6: [unique_lines[8], repeated_in_later, unique_lines[9]],
        7: [
            unique_lines[10],
            repeated_in_later,
            unique_lines[11],
            repeated_in_later,
            unique_lines[12],
        ],
        8: [notice_lines[0], unique_lines[13], notice_lines[1]],
        9: [*notice_lines, unique_lines[14]],
        10: [unique_lines[15], *notice_lines],
    }
    actual = {
        n: (row.removed_lines, row.partner_ids)
        for n, row in run_line_dedup(spark, lines_by_doc).items()
        if row.removed_lines
    }
    assert actual == {
        2: ([0, 2], [1]),
        3: ([0, 3], [1]),
        5: ([1], [4]),
        7: ([1, 3], [6]),
        10: ([1, 2], [9]),
    }


def test_removes_blocks_from_later_document_regardless_of_document_length(spark):
    long_doc = generate_lines(1, 8)
    short_doc = generate_lines(2, 2)
    unique_lines = generate_lines(3, 9)
    result = run_line_dedup(
        spark,
        {
            1: [*long_doc[:3], "Yes.", "", *long_doc[3:]],
            2: short_doc,
            3: [
                unique_lines[0],
                f"  {long_doc[2]}\r",
                "Yes.",
                "",
                long_doc[3],
                unique_lines[1],
            ],
            4: [*unique_lines[2:8], *short_doc, long_doc[7]],
            5: [unique_lines[8], "Yes."],
        },
    )
    assert all(
        result[n].clean_text == result[n].text and result[n].partner_ids == []
        for n in (1, 2, 5)
    )
    assert (result[3].removed_lines, result[3].clean_text) == (
        [1, 2, 3, 4],
        "\n".join(unique_lines[:2]),
    )
    assert (result[4].n_lines, result[4].removed_lines, result[4].partner_ids) == (
        9,
        [6, 7, 8],
        [1, 2],
    )


def test_removes_duplicate_blocks_without_rare_lines(spark):
    shared_lines = generate_lines(1, 4)
    result = run_line_dedup(
        spark,
        {n: [*shared_lines[:2], f"edit {n}", *shared_lines[2:]] for n in range(300)},
    )
    assert result[0].clean_text == result[0].text
    assert all(
        (result[n].clean_text, result[n].partner_ids) == (f"edit {n}", [0])
        for n in range(1, 300)
    )


def test_matches_documents_on_short_rare_line_when_other_lines_are_common(spark):
    menu = ["Home page of the site", "Contact the editors"]
    lines_by_doc = {
        1: menu[:1],
        2: menu[1:],
        3: [menu[0], "A rare heading", menu[1]],
        4: [menu[0], "A rare heading", menu[1]],
    }
    assert [
        row.removed_lines
        for _, row in sorted(run_line_dedup(spark, lines_by_doc).items())
    ] == [[], [], [], [0, 1, 2]]


def test_dedup_of_edited_copies_matches_all_pairs_comparison(spark):
    rng = random.Random(5)
    line_pool = [
        line
        for num_words in (1, 3, 9)
        for line in generate_lines(num_words, 60, num_words)
    ]
    lines_by_doc = [rng.choices(line_pool, k=8)]
    while len(lines_by_doc) < 120:
        lines = list(rng.choice(lines_by_doc))
        edit_start = rng.randrange(8)
        lines[edit_start : edit_start + rng.randrange(6)] = rng.choices(
            line_pool, k=rng.randint(1, 4)
        )
        lines_by_doc.insert(rng.randrange(len(lines_by_doc)), lines)

    expected_removed = [set() for _ in lines_by_doc]
    for earlier, later in combinations(range(len(lines_by_doc)), 2):
        expected_removed[later] |= find_shared_lines(
            lines_by_doc[earlier], lines_by_doc[later]
        )
        for start, _, length in Aligner(lines_by_doc[earlier]).common_blocks(
            lines_by_doc[later]
        ):
            block = range(start, start + length)
            assert (
                expected_removed[later].issuperset(block)
                or sum(len(lines_by_doc[later][i]) for i in block) < 50
            )

    result = run_line_dedup(spark, dict(enumerate(lines_by_doc)))
    assert [row.removed_lines for _, row in sorted(result.items())] == list(
        map(sorted, expected_removed)
    )
    assert sum(map(bool, expected_removed)) > 60


def test_edge_case_rows(spark):
    rows = make_edge_case_rows()
    duplicates = {(912, rows[9][1]), (None, rows[9][1]), rows[-1]}
    expected = Counter(
        (row[0], "" if row in duplicates else row[1] or "", "extra") for row in rows
    )
    result_df = remove_repeated_blocks(
        with_conflicting_columns(make_documents(spark, rows))
    )
    assert collect_multiset(result_df, "doc_id", "clean_text", "key") == expected


def test_empty_table(spark):
    assert remove_repeated_blocks(make_documents(spark, [])).collect() == []
