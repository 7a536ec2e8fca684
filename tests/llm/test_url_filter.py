"""Tests for URL rules and path templates. The sites and labels are synthetic."""

import re

import pytest

from pledgecast.llm import queries
from pledgecast.llm.url_filter import Rule, TreeSettings, classify_urls
from tests.llm.support import generate_text, query_rows, with_clashing_columns
from tests.support import assert_same_rows, get_physical_plan, rows, table

SCHEMA = "page_id long, url string, bad boolean"


def reference_verdict(url: str | None) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (rule.name, rule.verdict)
        for rule in queries.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda match: len(match[0]), default=(None, None)),
    )


def collect_verdicts(classified_df) -> list[tuple]:
    return rows(
        classified_df.selectExpr(
            "page_id", "host", "path", "rule", "nvl2(rule, verdict, null)"
        )
    )


@pytest.fixture(scope="module")
def learned(spark) -> dict:
    """Map each sample URL to its learned template and verdict."""

    def make_pages(pattern: str, n_pages: int, bad: bool | None) -> list[tuple]:
        slugs = [
            generate_text(f"{pattern}{n}", 3).replace(" ", "-") for n in range(n_pages)
        ]
        return [(pattern.format(n=n, slug=slug), bad) for n, slug in enumerate(slugs)]

    pages = [
        *make_pages("a.test/news/{n}", 40, False),
        *make_pages("a.test/casino/{slug}", 30, True),
        *make_pages("a.test/about/{n}", 10, None),
        *make_pages("b.test/casino/{slug}", 20, False),
        *make_pages("b.test/{slug}/ads/{n}.html", 20, True),
        *make_pages("b.test/{slug}/posts/{n}.html", 20, False),
        *[
            page
            for code in "xyz"
            for page in make_pages(f"c.test/{code}/tag/{{n}}", 5, True)
        ],
        *[
            page
            for code in "xyz"
            for page in make_pages(f"c.test/{code}/item/{{n}}", 5, False)
        ],
        *make_pages("d.test/x/tag/{n}", 5, True),
        ("a.test/casino/never-seen", None),
        ("a.test/casino/appeal", None),
        ("a.test/once", True),
        ("e.test/*/0123456789abcdef01/b/c/d", None),
    ]
    pages_df = table(
        spark,
        SCHEMA,
        [(n, f"https://{url}", bad) for n, (url, bad) in enumerate(pages)],
    )
    rules = [Rule("allow", "a.test", "/casino/appeal")]
    results = classify_urls(
        pages_df, rules, TreeSettings(max_depth=3, max_purity=0.8)
    ).collect()
    return {pages[row.page_id][0]: (row.template, row.verdict) for row in results}


def test_unlabelled_pages_inherit_template_verdict(learned):
    assert learned["a.test/casino/never-seen"] == ("/casino/*", "block")
    assert learned["a.test/news/3"] == ("/news/{n}", "allow")
    assert learned["a.test/about/3"] == ("/about/{n}", "allow")


def test_rule_overrides_tree_and_single_label_does_not_block(learned):
    assert learned["a.test/casino/appeal"] == ("/casino/*", "allow")
    assert learned["a.test/once"] == ("/once", "allow")


def test_trees_are_built_per_host_and_branch_below_wildcards(learned):
    assert {
        verdict for url, verdict in learned.items() if url.startswith("b.test")
    } == {
        ("/casino/*", "allow"),
        ("/*/ads/{n}.html", "block"),
        ("/*/posts/{n}.html", "allow"),
    }


def test_similar_branches_pool_labels_to_reach_minimum_support(learned):
    assert learned["d.test/x/tag/1"] == ("/x/tag/{n}", "allow")
    assert learned["c.test/x/tag/1"] == ("/{alike:1}/tag/{n}", "block")
    assert learned["c.test/z/item/1"] == ("/{alike:1}/item/{n}", "allow")


def test_templates_generalise_ids_and_deep_paths_and_escape_asterisks(learned):
    assert learned["e.test/*/0123456789abcdef01/b/c/d"] == ("/%*/{id}/b/**", "allow")


def test_paths_with_long_common_prefix_get_separate_verdicts(spark):
    prefix, long_path = "/a" * 40, "/long" * 50_000
    paths = [
        (f"{prefix}/{branch}/{'x' * n}", branch == "casino" if n > 1 else None)
        for branch in ("casino", "news")
        for n in range(1, 31)
    ]
    records = [(n, f"https://a.test{path}", bad) for n, (path, bad) in enumerate(paths)]
    classified_df = classify_urls(
        table(spark, SCHEMA, [*records, (60, f"https://a.test{long_path}", None)])
    )
    assert rows(classified_df, "page_id", "template", "verdict") == [
        *((n, f"{prefix}/casino/*", "block") for n in range(30)),
        *((n, f"{prefix}/news/*", "allow") for n in range(30, 60)),
        (60, long_path, "allow"),
    ]


def test_edge_case_urls_match_reference(spark):
    urls = [
        *(
            None,
            "",
            "example.net/en/",
            "://",
            "x://net",
            "http://net/",
            "http://planet/",
        ),
        *(
            "HTTP://É.Example.NET/en/?a#b",
            "http://example.net/EN/",
            "http://example.net:80/",
        ),
        *("http://example.com?x=/de/", "a://org/fr/x://y", "http://myexample.com/de/"),
        *("http://a\n.org/fr/\n", "http://example.com/de/" + "long/" * 50_000),
    ]
    records = [
        *((n, url, None) for n, url in enumerate(urls)),
        *[(None, urls[5], True)] * 2,
    ]
    pages_df = with_clashing_columns(
        table(spark, SCHEMA, records), "host", "path", "shape", "rule"
    )
    classified_df = classify_urls(
        pages_df, queries.URL_RULES, TreeSettings(max_depth=1)
    )
    assert_same_rows(
        collect_verdicts(classified_df),
        [(page_id, *reference_verdict(url)) for page_id, url, _ in records],
    )
    assert rows(classified_df.where("rule is null").select("verdict").distinct()) == [
        ("allow",)
    ]


def test_query_classifies_every_page_without_python_udfs(spark, data_dir):
    classified_df = queries.url_verdicts(spark, data_dir)
    records = query_rows(data_dir, "SELECT page_id, url FROM pages")
    assert not re.search("Python|Arrow", get_physical_plan(classified_df))
    assert_same_rows(
        collect_verdicts(classified_df),
        [(page_id, *reference_verdict(url)) for page_id, url in records],
    )


def test_empty_input_returns_no_rows_and_invalid_verdict_raises(spark):
    assert classify_urls(table(spark, SCHEMA, [])).collect() == []
    with pytest.raises(ValueError, match="verdict"):
        Rule("deny", "a.test")
