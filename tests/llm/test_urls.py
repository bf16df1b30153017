"""Test URL rule matching and propagation to aliases. All URLs and pages are synthetic."""

from itertools import product
from urllib.parse import urljoin

import pytest

from platemark.llm import queries
from platemark.llm.tables import TEXT_TABLE_SCHEMAS
from platemark.llm.urls import (
    ALLOW,
    BLOCK,
    extract_page_links,
    create_url_rules,
    with_url_verdict,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    run_statement,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df


def pages(spark, rows):
    return make_df(
        spark,
        TEXT_TABLE_SCHEMAS["pages"],
        [(page_id, *row) for page_id, row in enumerate(rows)],
    )


def make_canonical_html(target):
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_host = "a." * 100_000 + "net"
    expected = {
        "http://A.Example.COM/en/x?y#z": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
        "http://example.com?to=/en/": ("example.com", "", None, ALLOW),
        "x://net/es/a://b/": ("net", "/es/a://b/", "net/es/", BLOCK),
        "http://É.net:8/es/": ("É.net:8", "/es/", None, ALLOW),
        "http://tie.org/": ("tie.org", "/", "tie.org/", ALLOW),
        f"x://{long_host}/fr/": (long_host, "/fr/", "net/fr/", BLOCK),
        "file:///es/": ("", "/es/", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rules_df = create_url_rules(
        spark, [*queries.PAGE_RULES, (BLOCK, "tie.org/"), (ALLOW, "tie.org/")]
    )
    rows = [(url, None) for url in expected] + [
        (url, "<link " * 50_000) for url in expected
    ]
    actual = with_url_verdict(
        with_conflicting_columns(pages(spark, rows), "rule"), rules_df
    ).collect()
    assert to_multiset(
        (r.url, r.host, r.path, r.rule, r.verdict) for r in actual
    ) == to_multiset((url, *expected[url]) for url, _ in rows)
    assert_conflicting_columns_preserved(actual)


def test_link_resolution_matches_urljoin(spark):
    base_urls = ["https://a.test/x/y/page?q=1", "http://a.test", "http://a.test/x/"]
    hrefs = ["z", "./z?k=v", "../z", "../../../z", "..", "/top", "?p=2"]
    hrefs += ["//b.test/z", "http://c.test"]
    cases = list(product(base_urls, hrefs))
    links_df = extract_page_links(
        pages(spark, [(base, make_canonical_html(href)) for base, href in cases])
    )
    assert to_multiset(links_df) == to_multiset(
        (base, urljoin(base, href)) for base, href in cases
    )


def test_extracts_links_only_from_valid_canonical_and_refresh_tags(spark):
    html = """<!-- <link rel="canonical" href="/comment"> -->
        <script>w('<link rel="canonical" href="/script">')</script>
        <link rel="stylesheet" href="/canonical.css"><meta http-equiv="refresh" content="30">
        <LINK HREF='/one?a=1&amp;b=2' REL=Canonical>
        <meta content="0; URL='/two'" http-equiv="Refresh"/>"""
    links_df = extract_page_links(pages(spark, [("http://a.test/", html)]))
    assert sorted(row.target for row in links_df.collect()) == [
        "http://a.test/one?a=1&b=2",
        "http://a.test/two",
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    blocked_url = "http://bad.test/page"
    chain_pages = [
        (f"http://hop.test/{i}", make_canonical_html(f"/{i + 1}")) for i in range(12)
    ]
    fan_in_pages = [
        (f"http://crowd.test/{i}", make_canonical_html("//hop.test/3"))
        for i in range(3000)
    ]
    edge_cases = {
        ("https://hop.test:443/5?utm_source=x#top", ""): (BLOCK, blocked_url),
        ("http://hop.test/5?page=2", ""): (ALLOW, None),
        ("http://good.test/", make_canonical_html(blocked_url)): (ALLOW, None),
        ("http://behind.test/", make_canonical_html("http://good.test/")): (
            BLOCK,
            blocked_url,
        ),
        ("http://loop.test/a", make_canonical_html("b")): (ALLOW, None),
        ("http://loop.test/b", make_canonical_html("a")): (ALLOW, None),
        (None, make_canonical_html(blocked_url)): (ALLOW, None),
    }
    rules_df = create_url_rules(spark, [(BLOCK, "bad.test/"), (ALLOW, "good.test/")])
    redirect_rows = [("http://hop.test/12", blocked_url), (blocked_url, None)]
    redirects_df = make_df(spark, "url string, target string", redirect_rows)
    result_df = with_url_verdict(
        pages(spark, [*chain_pages, *fan_in_pages, *edge_cases]), rules_df, redirects_df
    )
    expected = (
        dict.fromkeys(chain_pages + fan_in_pages, (BLOCK, blocked_url)) | edge_cases
    )
    assert to_multiset(
        result_df.select("url", "verdict", "blocked_alias")
    ) == to_multiset((url, *outcome) for (url, _), outcome in expected.items())


def test_fixture_page_verdicts_match_reference_sql(spark, medium_dir):
    result_df = queries.page_verdicts(spark, medium_dir).drop("blocked_alias")
    assert to_multiset(result_df) == to_multiset(
        run_statement(medium_dir, "fitting_page_rules")
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_handles_skewed_host_with_many_pages_and_rules(spark):
    verdicts = {f"/{i}": (ALLOW, BLOCK)[i % 2] for i in range(0, 3000, 7)}
    rule_rows = [(verdict, "big.org", path) for path, verdict in verdicts.items()]
    edge_case_rows = [
        (BLOCK, "org", None),
        (None, "org", "/"),
        (BLOCK, None, "/"),
        rule_rows[0],
    ]
    rules_df = make_df(
        spark, "verdict string, host string, path string", rule_rows + edge_case_rows
    )
    paths = [f"/{i}" for i in range(5000)]

    def match_by_brute_force(path):
        longest_prefix = max(filter(path.startswith, verdicts), key=len, default=None)
        return (
            path,
            longest_prefix and f"big.org{longest_prefix}",
            verdicts.get(longest_prefix, ALLOW),
        )

    result_df = with_url_verdict(
        pages(spark, [(f"x://a.big.org{p}", None) for p in paths]), rules_df
    )
    assert to_multiset(result_df.select("path", "rule", "verdict")) == to_multiset(
        map(match_by_brute_force, paths)
    )
