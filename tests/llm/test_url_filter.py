"""Tests for URL filtering. All URLs are synthetic."""

import re

from dealtally.llm import queries
from dealtally.llm.url_filter import (
    SOFT_TERMS,
    STRICT_TERMS,
    UrlRule,
    Vocabulary,
    judge_urls,
)
from tests.llm import support
from tests.support import assert_same_rows, collect_tuples


def pages(spark, urls):
    return support.table(spark, list(enumerate(urls)), "page_id long, url string")


def run_url_filter(spark, urls, columns, *args):
    return collect_tuples(
        judge_urls(pages(spark, urls), *args).orderBy("page_id"), *columns.split()
    )


def reference_url_verdict(url):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        rule
        for rule in queries.URL_RULES
        if f".{host.lower()}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    if matching_rules:
        rule = max(matching_rules, key=lambda rule: len(rule.name))
        return host.lower(), path, rule.name, rule.verdict
    words = set(re.findall("[a-z]+", url.lower()))
    is_blocked = (
        words & set(STRICT_TERMS)
        or sum(SOFT_TERMS.get(word, 0) for word in words) >= 1.5
    )
    return host.lower(), path, None, "block" if is_blocked else "allow"


def test_query_matches_reference_implementation(spark, large_corpus):
    rows = support.read_rows(large_corpus, "pages")
    expected = [(row["page_id"], *reference_url_verdict(row["url"])) for row in rows]
    assert any(rule is None and verdict == "block" for *_, rule, verdict in expected)
    result = queries.url_verdicts(spark, large_corpus)
    assert_same_rows(
        collect_tuples(result, "page_id", "host", "path", "rule", "verdict"), expected
    )


def test_parses_host_and_path_and_selects_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com": ("example.com", "", None),
        "http://example.com?x=/en/": ("example.com", "", None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None),
        "x://net/fr/a://b\n": ("net", "/fr/a://b\n", "net/fr/"),
        "http://ÀB.subnet/es/#x": ("Àb.subnet", "/es/", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    assert run_url_filter(spark, cases, "host path rule", queries.URL_RULES) == list(
        cases.values()
    )


def test_terms_match_on_word_boundaries_and_count_once(spark):
    cases = {
        "http://CASINO24.example.org/": "block",
        "http://example.org/%63asino": "block",
        "http://example.org/" + "a/" * 500_000 + "casino": "block",
        "http://specialist.essex.example.org/alphabets/free": "allow",
        "http://example.org/casinoé": "allow",
        "http://example.org/poker/poker/poker": "allow",
        "http://example.org/free-farm": "allow",
        "http://example.org/hot-free-cams": "block",
        "http://free.example.org/?q=poker": "block",
        None: "allow",
    }
    assert run_url_filter(spark, cases, "verdict") == [
        (verdict,) for verdict in cases.values()
    ]


def test_rules_override_vocabulary_and_ties_use_first_rule(spark):
    rules = [UrlRule("allow", "example.org"), UrlRule("block", "example.org")]
    urls = [
        "http://example.org/newt",
        "http://example.net/newt",
        "http://example.net/newt",
    ]
    actual = run_url_filter(
        spark, urls, "strict_terms verdict", rules, Vocabulary(["Newt"], {})
    )
    assert actual == [(["newt"], "allow"), (["newt"], "block"), (["newt"], "block")]
    assert run_url_filter(spark, urls[1:2], "verdict", [], Vocabulary([], {})) == [
        ("allow",)
    ]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    df = pages(spark, ["http://example.org/casino", None])
    support.assert_columns_pass_through(judge_urls, df, "host")
    assert judge_urls(pages(spark, [])).collect() == []
