"""Tests for URL rules and path templates. All URLs are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from statistics import fmean

import pyarrow as pa
import pytest

from haulmetry.llm.queries import URL_RULES
from haulmetry.llm.url_filter import Rule, classify_urls
from tests.llm.corpus import (
    collect_multiset,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "bad": pa.bool_()})

URL_CASES = [
    (
        "https://WWW.Example.ORG/en/12?x=/y#z",
        "www.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://example.org/ES/2", "example.org", "/ES/2", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?q=/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("x://com/de/?to=http://org/", "com", "/de/", "com/de/", "block"),
    ("http://a.com#/de/", "a.com", "", None, "allow"),
    ("http://telecom/de/a\nb", "telecom", "/de/a\nb", None, "allow"),
    (
        "http://É.com/fr/" + "deep/" * 5000,
        "É.com",
        "/fr/" + "deep/" * 5000,
        "com/fr/",
        "allow",
    ),
    (":///de/", "", "/de/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_parses_edge_case_urls_and_matches_longest_rule(spark):
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(page_id, case[0]) for case in URL_CASES for page_id in (1, 1, None)],
    )
    result_df = classify_urls(with_conflicting_columns(pages_df), URL_RULES)
    assert collect_multiset(
        result_df, "url", "host", "path", "rule", "verdict", "shape"
    ) == {(*case, "extra"): 3 for case in URL_CASES}


def test_templates_are_generalised_merged_and_blocked_by_purity(spark):
    def make_labelled_urls(path_pattern, labels, host="shop.test"):
        return [
            (
                f"http://{host}{path_pattern.format(n=n, slug=generate_text(n, 1))}",
                is_bad,
            )
            for n, is_bad in enumerate(labels)
        ]

    labelled_urls = [
        *make_labelled_urls("/tag/x{slug}", [True] * 10 + [None] * 2),
        *make_labelled_urls("/news/{n}", [False] * 20 + [True]),
        *make_labelled_urls("/about/{n}", [None] * 4),
        *make_labelled_urls("/tag/x{slug}", [True, None, None], "thin.test"),
        *(
            row
            for name in "abcd"
            for row in make_labelled_urls(
                f"/{name}/{{n}}.html", [True, True, None], "farm.test"
            )
        ),
    ]
    result_df = classify_urls(
        table(spark, PAGES_SCHEMA, [(n, *row) for n, row in enumerate(labelled_urls)]),
        bad="bad",
    )
    assert collect_multiset(result_df, "host", "template", "verdict") == Counter(
        {
            ("shop.test", "/tag/*", "block"): 12,
            ("shop.test", "/news/{n}", "allow"): 21,
            ("shop.test", "/about/{n}", "allow"): 4,
            ("thin.test", "/tag/*", "allow"): 3,
            ("farm.test", "/*/{n}.html", "block"): 12,
        }
    )
    assert result_df.where("host = 'farm.test'").first().purity == pytest.approx(
        (8 + 0.2) / (8 + 2)
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def reference_templates(
    paths: list[list[str]], labels: list[bool | None]
) -> list[tuple[str, float]]:
    """Compute the template and purity of each page on a single host by pairwise comparison."""

    def has_min_support(depth, segment):
        return sum(path[depth : depth + 1] == [segment] for path in paths) >= 3

    def select_labels(mask):
        return [
            label
            for is_selected, label in zip(mask, labels)
            if is_selected and label is not None
        ]

    def matches_sibling_label_rate(parent, segment):
        branches = [
            path[len(parent) : len(parent) + 1] if path[: len(parent)] == parent else []
            for path in generalised_paths
        ]
        segment_labels = select_labels(branch == [segment] for branch in branches)
        sibling_labels = select_labels(
            branch not in ([], [segment]) for branch in branches
        )
        if not segment_labels or not sibling_labels:
            return False
        rate_diff = abs(fmean(segment_labels) - fmean(sibling_labels))
        pooled_rate = fmean(segment_labels + sibling_labels)
        return rate_diff == 0 or rate_diff < 2 * math.sqrt(
            pooled_rate
            * (1 - pooled_rate)
            * (1 / len(segment_labels) + 1 / len(sibling_labels))
        )

    generalised_paths = [
        [
            segment if has_min_support(depth, segment) else "*"
            for depth, segment in enumerate(path)
        ]
        for path in paths
    ]
    templates = [
        [
            "*" if matches_sibling_label_rate(path[:depth], segment) else segment
            for depth, segment in enumerate(path)
        ]
        for path in generalised_paths
    ]
    label_groups = [
        select_labels(other == template for other in templates)
        for template in templates
    ]
    return [
        ("/" + "/".join(template), (sum(group) + 0.2) / (len(group) + 2))
        for template, group in zip(templates, label_groups)
    ]


def test_templates_of_random_sites_match_brute_force(spark):
    rng, pages, expected = random.Random(2), [], []
    for host, num_pages in {
        "small.test": 12,
        "medium.test": 60,
        "large.test": 400,
    }.items():
        common_segments = ["spam", "news", "shop", "{n}"]
        paths = [
            [
                rng.choice([*common_segments, generate_text(n, 1)])
                for _ in range(rng.randint(1, 3))
            ]
            for n in range(num_pages)
        ]
        labels = [
            rng.choice([None, *[rng.random() < (0.9 if "spam" in path else 0.1)] * 3])
            for path in paths
        ]
        for n, (path, label) in enumerate(zip(paths, labels)):
            pages.append(
                (len(pages), "/".join([f"http://{host}", *path]).format(n=n), label)
            )
        expected += reference_templates(paths, labels)

    result_rows = (
        classify_urls(table(spark, PAGES_SCHEMA, pages), bad="bad")
        .orderBy("page_id")
        .collect()
    )
    assert [
        (row.template, pytest.approx(row.purity)) for row in result_rows
    ] == expected
    assert {row.verdict for row in result_rows if row.purity >= 0.7} == {"block"}


def test_rules_override_templates_and_block_takes_precedence_on_tie(spark):
    pages_df = table(
        spark, PAGES_SCHEMA, [(n, f"http://a.test/p/{n}", True) for n in range(10, 40)]
    )
    rules = [
        Rule("allow", "test", "/p/10"),
        Rule("allow", "test", "/p/11"),
        Rule("block", "test", "/p/11"),
    ]
    assert collect_multiset(
        classify_urls(pages_df, rules, "bad").where("verdict = 'allow'"), "page_id"
    ) == {(10,): 1}


def test_empty_table_and_invalid_rule(spark):
    assert classify_urls(table(spark, PAGES_SCHEMA, []), URL_RULES).collect() == []
    with pytest.raises(ValueError):
        Rule("maybe", "org")
