"""Test the prefix join against brute-force matching and verify URL rule precedence."""

import random

from tests.comparing import assert_rows
from tests.llm.corpus import get_physical_plan, table, with_extra_columns
from tripflow.llm.prefix_join import prefix_join
from tripflow.llm.queries import URL_RULES
from tripflow.llm.url_filter import classify_urls

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "host string, path string, verdict string"
COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


def test_prefix_join_handles_nested_prefixes_across_partitions_and_skewed_keys(spark):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set(COALESCE_PARTITIONS_KEY, False)
    keys = [bytes(rng.choices(b"\x00a\xfe", k=rng.randrange(6))) for _ in range(260)]
    lookup_keys = [*keys[:200], *[b"aa"] * 200]
    prefixes = [*keys[200:], b"", b"a", b"aa"]
    joined_df = prefix_join(
        table(session, "number long, key binary", enumerate(lookup_keys)),
        table(session, "key binary, prefix binary", zip(prefixes, prefixes)),
    )
    expected = {
        (n, prefix)
        for n, key in enumerate(lookup_keys)
        for prefix in prefixes
        if key.startswith(prefix)
    }
    assert_rows(joined_df, list(expected))


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://Blog.EXAMPLE.org/es/1?x#y",
            "blog.example.org",
            "/es/1",
            "example.org/es/",
        ),
        ("http://example.org/en/19", "example.org", "/en/19", "example.org/en/1"),
        ("http://example.org/en/2", "example.org", "/en/2", "org/"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/"),
        ("http://example.org", "example.org", "", None),
        ("http://example.org?/es/", "example.org", "", None),
        ("http://example.org:80/es/", "example.org:80", "/es/", None),
        ("http://example.org.net/es/", "example.org.net", "/es/", None),
        ("x://com/de/://a.com/fr/", "com", "/de/://a.com/fr/", "com/de/"),
        (
            "http://É.com/fr/\n" + "é" * 50_000,
            "É.com",
            "/fr/\n" + "é" * 50_000,
            "com/fr/",
        ),
        ("example.org/es/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    pages = table(spark, PAGE_SCHEMA, [(n, url) for n, (url, *_) in enumerate(cases)])
    classified_df = classify_urls(
        with_extra_columns(pages, "host", "key", "page"),
        table(spark, RULE_SCHEMA, URL_RULES),
    )
    verdicts = {host + path: verdict for host, path, verdict in URL_RULES}
    expected = [
        (n, *case[1:], verdicts.get(case[3], "allow")) for n, case in enumerate(cases)
    ]
    assert "Python" not in get_physical_plan(classified_df)
    assert_rows(classified_df, expected)


def test_handles_ties_duplicates_and_nulls(spark):
    rules = [("a.b", "/", "allow"), ("b", "/xy", "block"), ("b", "/xy", "block")]
    rules += [("C", None, "allow"), (None, "/", "allow"), ("d", "/", None)]
    pages = [(1, "h://a.b/xy"), (1, "h://a.b/xy"), (None, "h://c"), (2, "h://d/")]
    classified_df = classify_urls(
        table(spark, PAGE_SCHEMA, pages),
        table(spark, RULE_SCHEMA, rules),
        default="block",
    )
    expected = [(1, "b/xy", "block")] * 2 + [(None, "c", "allow"), (2, None, "block")]
    assert_rows(classified_df.select("page_id", "rule", "verdict"), expected)


def test_handles_empty_input(spark):
    pages = table(spark, PAGE_SCHEMA, [(1, "h://a/")])
    rules = table(spark, RULE_SCHEMA, URL_RULES)
    assert_rows(classify_urls(pages, rules.limit(0)), [(1, "a", "/", None, "allow")])
    assert_rows(classify_urls(pages.limit(0), rules), [])
