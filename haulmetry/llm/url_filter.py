"""URL filtering with explicit rules and a per-host tree of path templates, using only built-in Spark functions.

The tree is stored as a table with one row per path prefix, so all hosts and levels are processed at once:

1. Numbers and identifiers in a path are replaced with placeholders, and rare segments with ``*``.
2. Sibling branches whose labels do not differ significantly are merged into ``*``, along with their subtrees.
3. A template is blocked if the smoothed fraction of bad labels among its pages is high.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from haulmetry.functions.columns import ColumnOrName, as_column
from haulmetry.llm.lanes import salted_join, salt_bucket, salt_bitmask
from haulmetry.llm.rows import null_to_empty, pack, unpack
from haulmetry.llm.text import ascii_lower
from haulmetry.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_IDENTIFIER = "[0-9a-fA-F][0-9a-fA-F-]{15,}"
_COUNT_COLUMNS = ("pages", "labelled", "bad")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, matching all paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL with this host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for learning path templates.

    A segment becomes a wildcard if fewer than ``min_support`` of the host's pages have it at that depth. A branch
    differs from its siblings if a two-proportion z-test gives at least ``z_score``. Purity is smoothed with
    ``prior_weight`` pseudo-counts, of which the fraction ``prior`` is bad; templates at or above ``min_purity`` are
    blocked. The tree has ``depth`` levels, and the last holds the remainder of any longer path.
    """

    min_support: int = 3
    z_score: float = 2.0
    prior: float = 0.1
    prior_weight: float = 2.0
    min_purity: float = 0.7
    depth: int = 12


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    bad: ColumnOrName | None = None,
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` to pages with ``page_id`` and ``url``.

    The longest matching rule sets the verdict, and block wins ties. If no rule matches, the page's template is used.
    Templates are learnt from the rule verdicts, falling back to the nullable boolean label ``bad``.

    A null URL, or one without ``://``, gets an empty host and path and is classified as usual. Every row counts as
    a page, including duplicates and rows with a null id. Other columns are kept unless an output has the same name.
    """
    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    input_label = lit(None) if bad is None else as_column(bad)
    urls = pack(
        pages,
        host=ascii_lower(host),
        path=path,
        given=input_label.cast("boolean"),
        lane=salt_bucket("page_id", "url"),
    )
    urls = urls.withColumns(
        {
            "ruling": _match_rules(rules),
            "shape": _path_pattern(col("path"), settings.depth),
        }
    )

    label = coalesce(col("ruling.verdict") == BLOCK, col("given"))
    counts = (
        count("*").alias("pages"),
        count(label).alias("labelled"),
        count_if(label).alias("bad"),
    )
    patterns = urls.groupBy("host", "shape").agg(
        *counts, salt_bitmask().alias("page_lanes")
    )
    templates = _merge_similar_branches(
        _generalise_rare_segments(patterns, settings), settings
    )
    scored = salted_join(
        urls, _with_purity(templates, settings), ["host", "shape"], "left"
    )

    predicted = when(col("purity") >= settings.min_purity, BLOCK).otherwise(ALLOW)
    classified = scored.withColumns(
        {"rule": col("ruling.rule"), "verdict": coalesce("ruling.verdict", predicted)}
    )
    return unpack(classified, "host", "path", "rule", "verdict", "template", "purity")


def _match_rules(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        result = struct(
            lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(rule.fits(col("host"), col("path")), result)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
    )
    return coalesce(
        *map(match_rule, sorted_rules),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _path_pattern(path: Column, depth: int) -> Column:
    """Split a path into segments, with placeholders for ids and numbers. The leading slash gives an empty segment."""
    return split(
        regexp_replace(regexp_replace(path, _IDENTIFIER, "{id}"), "[0-9]+", "{n}"),
        "/",
        depth + 1,
    )


def _steps(templates: DataFrame) -> DataFrame:
    """Explode each path pattern's template into one row per segment, with a hash identifying its ``parent`` node."""
    segments = materialize(templates).select(
        "*", posexplode("template").alias("depth", "segment"), salt_bucket("shape")
    )
    return segments.withColumn("parent", xxhash64(F.slice("template", 1, col("depth"))))


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _apply_wildcards(
    segments: DataFrame, literal_nodes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Rebuild the templates, replacing every segment that is not in ``literal_nodes`` with a wildcard."""
    flagged = salted_join(
        segments,
        literal_nodes.select(*keys, "lanes", lit(True).alias("literal")),
        keys,
        "left",
    )
    segment = struct(
        "depth",
        when(col("literal"), col("segment")).otherwise(WILDCARD).alias("segment"),
    )
    by_pattern = flagged.groupBy("host", "shape", "page_lanes", *_COUNT_COLUMNS)
    return by_pattern.agg(
        sort_array(collect_list(segment))["segment"].alias("template")
    )


def _generalise_rare_segments(
    patterns: DataFrame, settings: TemplateSettings
) -> DataFrame:
    keys = ["host", "depth", "segment"]
    segments = _steps(patterns.withColumn("template", col("shape")))
    segment_counts = segments.groupBy(*keys).agg(*_sum_counts(), salt_bitmask())
    return _apply_wildcards(
        segments,
        segment_counts.filter(f"depth = 0 OR pages >= {settings.min_support}"),
        keys,
    )


def _merge_similar_branches(
    templates: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Merge branches similar to their pooled siblings. A branch is left unchanged if either side has no labels."""
    parent_keys = ["host", "parent"]
    keys = ["host", "parent", "segment"]
    segments = _steps(templates)
    branches = (
        segments.groupBy(*keys)
        .agg(*_sum_counts(), salt_bitmask().alias("step_lanes"))
        .select("*", salt_bucket("segment"))
    )
    totals = F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad")
    branch_stats = salted_join(
        branches,
        branches.groupBy(*parent_keys).agg(*totals, salt_bitmask()),
        parent_keys,
    )

    n_branch = col("labelled")
    n_siblings = col("all_labelled") - col("labelled")
    rate_diff = try_divide("bad", n_branch) - try_divide(
        col("all_bad") - col("bad"), n_siblings
    )
    pooled = try_divide("all_bad", "all_labelled")
    std_error = sqrt(
        pooled
        * (1 - pooled)
        * (try_divide(lit(1), n_branch) + try_divide(lit(1), n_siblings))
    )
    is_similar = (
        (rate_diff == 0) | (F.abs(rate_diff) < settings.z_score * std_error)
    ).eqNullSafe(True)
    return _apply_wildcards(
        segments,
        branch_stats.filter(~is_similar).withColumnRenamed("step_lanes", "lanes"),
        keys,
    )


def _with_purity(templates: DataFrame, settings: TemplateSettings) -> DataFrame:
    keys = ["host", "template"]
    patterns = materialize(
        templates.withColumn("template", array_join("template", "/"))
    ).select("*", salt_bucket("shape"))
    purity = (F.sum("bad") + settings.prior * settings.prior_weight) / (
        F.sum("labelled") + settings.prior_weight
    )
    scored = salted_join(
        patterns,
        patterns.groupBy(*keys).agg(purity.alias("purity"), salt_bitmask()),
        keys,
    )
    return scored.select(
        "host", "shape", "template", "purity", col("page_lanes").alias("lanes")
    )
