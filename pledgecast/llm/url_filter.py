"""URL filtering using explicit rules and a tree of path templates learned per host.

The tree is built one path level at a time. Under each node, low-frequency segments collapse into
a wildcard, and siblings with statistically similar labels are merged so that their subtrees pool
their label counts. A template is rejected when its smoothed bad-page rate is high. Everything is
implemented as DataFrame expressions over aggregated counts, with no Python UDFs.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.execution import materialize
from pledgecast.llm.skew import salted_left_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_OPAQUE_ID = r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}"
_COUNT_COLUMNS = ("n_pages", "n_labelled", "n_bad")
_NODE_KEYS = ["host", "template"]


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for the ``path`` prefix on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        """The rule's display name, such as ``example.com/de/``."""
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for building and scoring path templates.

    Segments on fewer than ``min_pages`` pages collapse to ``*`` if a node has at least
    ``min_variants`` of them. Other siblings with at least ``min_labels`` labels are bucketed into
    ``n_bands`` bands by bad-page rate, and merge within a band unless they deviate from its pooled
    rate by more than ``max_z`` standard errors. If ``max_depth`` is set, deeper segments collapse
    to ``**``; otherwise the full path is used. Purity is the bad-page rate smoothed with
    ``prior_weight`` pseudo-labels at the global rate. Templates at or above ``max_purity`` are
    rejected.
    """

    min_pages: int = 5
    min_variants: int = 5
    min_labels: int = 5
    n_bands: int = 3
    max_z: float = 2.0
    max_depth: int | None = None
    prior_weight: float = 5.0
    max_purity: float = 0.7


def url_host(url: Column) -> Column:
    """Extract the host after the first ``://``, lowercasing ASCII only; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query and fragment; empty if there is no host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Allow or block each page, given its ``page_id``, ``url`` and ``bad`` (null if unlabelled).

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``,
    ``template`` and ``purity``. The longest matching rule takes precedence, and block rules win
    ties. If no rule matches, the template's verdict applies. A null or malformed URL has an empty
    host and path, and a template without labels is never rejected. Rows are not deduplicated,
    null ids are preserved, empty input gives empty output, and extra columns are ignored.
    """
    url = F.col("url")
    parsed = materialize(
        pages.select(
            "page_id",
            F.col("bad").cast("boolean"),
            url_host(url).alias("host"),
            url_path(url).alias("path"),
        ).withColumn("shape", _normalise_path(F.col("path"), settings.max_depth))
    )
    shape_counts = parsed.groupBy("host", "shape").agg(
        F.count("*").alias("n_pages"),
        F.count("bad").alias("n_labelled"),
        F.count_if("bad").alias("n_bad"),
    )
    scored = salted_left_join(
        parsed, path_templates(shape_counts, settings), ["host", "shape"], ["page_id"]
    )
    matched_rule = _match_longest_rule(rules)
    template_verdict = F.when(F.col("rejected"), BLOCK).otherwise(ALLOW)
    return scored.select(
        "page_id",
        "host",
        "path",
        matched_rule["name"].alias("rule"),
        F.coalesce(matched_rule["verdict"], template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def path_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Derive ``template``, ``purity`` and ``rejected`` from counts per ``host`` and ``shape``."""
    shapes = materialize(shapes.withColumn("template", F.lit("")))
    n_labelled, n_bad = shapes.agg(F.sum("n_labelled"), F.sum("n_bad")).first()
    depth = 0
    while (level := _next_branching_level(shapes, depth, settings)) is not None:
        shapes = materialize(
            _extend_templates(
                _append_segments(shapes, depth, level - depth), level, settings
            )
        )
        depth = level + 1
    shapes = _append_segments(shapes, depth, F.size("shape"))

    prior_bad = settings.prior_weight * n_bad / n_labelled if n_labelled else 0.0
    purity = F.try_divide(
        F.col("n_bad") + prior_bad, F.col("n_labelled") + settings.prior_weight
    )
    is_rejected = (F.col("n_bad") > 0) & (purity >= settings.max_purity)
    templates = _sum_counts(shapes, *_NODE_KEYS).select(
        *_NODE_KEYS, purity.alias("purity"), is_rejected.alias("rejected")
    )
    return salted_left_join(
        shapes.drop(*_COUNT_COLUMNS), templates, _NODE_KEYS, spread_by=["shape"]
    )


def _normalise_path(path: Column, max_depth: int | None) -> Column:
    """Split a path into segments, replacing ids and numbers with placeholders.

    Literal ``*`` and ``{`` are escaped with ``%``.
    """
    escaped = F.replace(
        F.replace(path, F.lit("*"), F.lit("%*")), F.lit("{"), F.lit("%{")
    )
    normalised = F.regexp_replace(
        F.regexp_replace(escaped, _OPAQUE_ID, "{id}"), "[0-9]+", "{n}"
    )
    if max_depth is None:
        parts = F.split(normalised, "/")
        return F.slice(parts, 2, F.size(parts))
    parts = F.split(normalised, "/", max_depth + 2)
    segments = F.slice(parts, 2, max_depth)
    return F.when(
        F.size(parts) > max_depth + 1, F.array_append(segments, "**")
    ).otherwise(segments)


def _next_branching_level(
    shapes: DataFrame, depth: int, settings: TreeSettings
) -> int | None:
    """Return the first level at or after ``depth`` where a node has enough branches to merge.

    Other levels need no pass over the data, so path length alone does not add iterations.
    """
    segments = F.posexplode(F.slice("shape", depth + 1, F.size("shape"))).alias(
        "offset", "segment"
    )
    branches = _sum_counts(
        shapes.select(*_NODE_KEYS, *_COUNT_COLUMNS, segments),
        *_NODE_KEYS,
        "offset",
        "segment",
    )
    n_eligible = F.count_if(F.col("n_labelled") >= max(1, settings.min_labels))
    may_merge = (F.count("*") >= settings.min_variants) | (n_eligible > 1)
    levels = branches.groupBy(*_NODE_KEYS, "offset").agg(may_merge.alias("may_merge"))
    return levels.where("may_merge").agg(F.min("offset") + depth).first()[0]


def _append_segments(
    shapes: DataFrame, level: int, n_segments: Column | int
) -> DataFrame:
    """Append up to ``n_segments`` segments of each shape to its template, starting at ``level``."""
    segments = F.slice("shape", level + 1, n_segments)
    return shapes.withColumn("template", F.concat_ws("/", "template", segments))


def _extend_templates(
    shapes: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Append each shape's segment at ``level`` to its template, or its pool label if merged."""
    shapes = shapes.withColumn("segment", F.get("shape", level))
    bad_rate = F.col("n_bad") / F.col("n_labelled")
    band = F.least(F.floor(bad_rate * settings.n_bands), F.lit(settings.n_bands - 1))
    pool = F.when(F.col("n_pages") < settings.min_pages, "*").when(
        F.col("n_labelled") >= max(1, settings.min_labels),
        F.format_string("{alike:%d}", band),
    )
    branches = _sum_counts(shapes.where(F.isnotnull("segment")), *_NODE_KEYS, "segment")
    branches = materialize(branches.withColumn("pool", pool).where(F.isnotnull("pool")))
    pools = branches.groupBy(*_NODE_KEYS, "pool").agg(
        F.count("*").alias("n_branches"),
        F.try_divide(F.sum("n_bad"), F.sum("n_labelled")).alias("pooled"),
    )

    standard_error = F.sqrt(
        F.col("pooled") * (1 - F.col("pooled")) / F.col("n_labelled")
    )
    is_similar = F.abs(bad_rate - F.col("pooled")) <= settings.max_z * standard_error
    should_merge = F.when(
        F.col("pool") == "*", F.col("n_branches") >= settings.min_variants
    ).otherwise((F.col("n_branches") > 1) & is_similar)
    merged = salted_left_join(
        branches, pools, [*_NODE_KEYS, "pool"], spread_by=["segment"]
    ).where(should_merge)
    return (
        salted_left_join(
            shapes,
            merged.select(*_NODE_KEYS, "segment", "pool"),
            [*_NODE_KEYS, "segment"],
            ["shape"],
        )
        .withColumn(
            "template", F.concat_ws("/", "template", F.coalesce("pool", "segment"))
        )
        .drop("segment", "pool")
    )


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
