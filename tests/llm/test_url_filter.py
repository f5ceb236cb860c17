"""URL filter tests. All sites and pages are synthetic."""

from tests.helpers import assert_matches_sql, assert_rows_equal, open_database
from undertone.llm import queries
from undertone.llm.queries_sql import URL_RULE_MATCHES
from undertone.llm.url_filter import (
    RULES_SCHEMA,
    infer_redirects,
    extract_declared_links,
    filter_urls,
)
from undertone.sources.tables import create_small_table

LINKS_SCHEMA = "source string, target string"


def test_longest_matching_rule_takes_precedence_and_ties_resolve_to_allow(spark):
    rules = [
        *queries.URL_RULES,
        ("block", "ORG", "/fr/"),
        ("block", "x.test", None),
        ("deny", "com", "/"),
        (None,) * 3,
    ]
    cases = [
        (
            "http://A.Example.NET/en/x?y#z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("x://É.org/fr/?to=http://a.net/", "É.org", "/fr/", "org/fr/", "allow"),
        ("http://x.test", "x.test", "", "x.test", "block"),
        ("http://a.com/", "a.com", "/", None, "allow"),
        ("example.net/de/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages = create_small_table(
        spark, [(case[0], "old") for case in cases], "url string, Verdict string"
    )
    verdicts = filter_urls(
        pages,
        create_small_table(spark, rules * 2, RULES_SCHEMA),
        create_small_table(spark, [], LINKS_SCHEMA),
    )
    assert_rows_equal(verdicts.drop("blocked_alias"), cases)


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, any_limits):
    blocked_url = "http://spam.net/"
    allowed_url = "http://example.net/en/"
    links = [
        ("http://a.test/", "http://hop.test/"),
        ("http://hop.test/", blocked_url),
        (allowed_url, "http://a.test/"),
    ]
    links += [("http://b.test/", allowed_url), ("http://c.test/", "http://d.test/")]
    links += [("http://c.test/", None), (blocked_url, None)]
    cases = [
        ("http://a.test/", "block", blocked_url),
        ("http://b.test/", "block", blocked_url),
        (allowed_url, "allow", None),
        ("http://c.test/", "allow", None),
        (None, "allow", None),
    ]
    pages = create_small_table(spark, [case[:1] for case in cases], "url string")
    verdicts = filter_urls(
        pages,
        create_small_table(spark, queries.URL_RULES, RULES_SCHEMA),
        create_small_table(spark, links, LINKS_SCHEMA),
    )
    assert_rows_equal(verdicts.select("url", "verdict", "blocked_alias"), cases)


def test_extracts_and_resolves_links_from_html(spark):
    base_url = "https://a.test/dir/page"
    html = """<link rel="stylesheet" href="s.css"><!-- <link rel=canonical href=/commented> -->
        <script>document.write('<link rel=canonical href=/scripted>')</script>
        <LINK HREF='../up?a=1&amp;b=2' REL="Canonical"/><link rel=canonical href=//b.test/x>
        <meta http-equiv="Refresh" content="0; URL='http://c.test/'"><meta http-equiv=refresh content=30>
        <link rel=canonical href="http://[broken"><!-- never closed <link rel=canonical href=/lost>"""
    rows = [(base_url, html), (base_url, None), (None, html), (base_url, "<" * 10**6)]
    pages = create_small_table(spark, rows, "url string, html string")
    targets = ["https://a.test/up?a=1&b=2", "https://b.test/x", "http://c.test/", None]
    assert_rows_equal(
        extract_declared_links(pages), [(base_url, target) for target in targets]
    )


def test_infers_redirects_to_normalized_urls(spark):
    cases = [
        (
            "http://WWW.a.test/X?utm_source=f&page=2&ref=x#top",
            "https://a.test/X?page=2",
        ),
        ("https://m.test/?prefer=1", "https://m.test/?prefer=1"),
    ]
    pages = create_small_table(
        spark, [(url,) for url in [*dict(cases), None, "ftp://a.test/"]], "url string"
    )
    assert_rows_equal(infer_redirects(pages), cases)


def test_applied_rules_match_reference_sql(spark, corpus):
    verdicts = queries.apply_url_rules(spark, corpus)
    rule_matches = verdicts.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_sql(rule_matches, open_database(corpus), URL_RULE_MATCHES)
    assert verdicts.filter(
        "rule IS NULL AND (verdict = 'block') != (blocked_alias IS NOT NULL)"
    ).isEmpty()
