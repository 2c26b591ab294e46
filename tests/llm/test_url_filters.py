"""Tests for URL filtering against brute-force matching of every rule on every URL."""

import random
import re
from fnmatch import fnmatchcase

import pytest

from tests.llm.corpus import assert_native_plan, lower_ascii, with_conflicting_columns
from tests.support import assert_same_rows, create_df
from varve.llm.jobs import URL_RULES
from varve.llm.tables import literal_table
from varve.llm.url_filters import RULE_SCHEMA, index_rules, classify_urls

PAGE_SCHEMA = "page_id long, url string"
LONG_PATH = "".join(f"/{number}" for number in range(30_000))


def brute_force_verdict(url, rules):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (len(domain + path_prefix), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if (not domain or fnmatchcase(host, domain) or fnmatchcase(host, f"*.{domain}"))
        and fnmatchcase(path, f"{path_prefix}*")
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict, url


def run_url_filter(spark, pages, rules, **options):
    pages_df = with_conflicting_columns(
        create_df(spark, PAGE_SCHEMA, pages), "host", "rule", "token", "verdict"
    )
    return classify_urls(pages_df, literal_table(spark, RULE_SCHEMA, rules), **options)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.NET/en/1?x=/de/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "https://example.net:80/": ("example.net:80", "/", None, "allow"),
        "https://example.net\n/": ("example.net\n", "/", None, "allow"),
        "x://É.org/fr/#a://b.net/": ("É.org", "/fr/", "org/fr/", "allow"),
        "http://example.com/de/\nx": (
            "example.com",
            "/de/\nx",
            "example.com/de/",
            "block",
        ),
        f"s://net{LONG_PATH}": ("net", LONG_PATH, "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = run_url_filter(spark, list(enumerate(expected)), URL_RULES)
    assert {row.url: tuple(row)[1:5] for row in result.collect()} == expected
    assert_native_plan(result)


def test_indexed_rule_lookup_matches_brute_force(spark, either_plan):
    rng = random.Random(3)

    def join_random(parts, separator):
        return separator.join(rng.choices(parts, k=rng.randint(0, 3)))

    literals = ["a", "ab", "b-1", "é", "c+"]
    globs = ["*", "a*", "*b"]
    rules = [
        (
            rng.choice(["allow", "block"]),
            join_random(literals + globs, "."),
            "/" + join_random(literals + globs, "/"),
        )
        for _ in range(60)
    ]
    pages = [
        (
            n % 350 or None,
            f"s://{join_random(literals, '.')}/{join_random(literals, '/')}",
        )
        for n in range(400)
    ]
    pages += [pages[1], (7, "s://a/" + "ab/" * 300)]
    expected = [(page_id, *brute_force_verdict(url, rules)) for page_id, url in pages]
    assert_same_rows(run_url_filter(spark, pages, rules), expected)


def test_rules_are_indexed_by_rarest_complete_token(spark):
    pages = create_df(
        spark,
        PAGE_SCHEMA,
        enumerate(["s://a.com/ads/", "s://b.com/ads/", "s://b.com/x/"]),
    )
    rules = [
        ("block", "a.com", "/ads/"),
        ("block", "b.com", "/x/y"),
        ("block", "*c", "/d"),
    ]
    index = index_rules(literal_table(spark, RULE_SCHEMA, rules), pages)
    assert_same_rows(
        index.select("rule", "token"),
        [("a.com/ads/", "a"), ("b.com/x/y", "/x"), ("*c/d", "")],
    )


def test_handles_empty_input_and_rejects_invalid_verdicts(spark):
    assert run_url_filter(spark, [], URL_RULES).count() == 0
    assert (
        run_url_filter(spark, [(1, "s://a/")], [], default="block").first().verdict
        == "block"
    )
    with pytest.raises(Exception, match="verdict must be"):
        run_url_filter(spark, [(1, "s://a/")], [("maybe", "a", "/")]).collect()
