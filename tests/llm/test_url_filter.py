"""Test URL filtering on hand-written cases and against unindexed evaluation of every rule."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from sensorlake.llm import jobs, sql
from sensorlake.llm.settings import SITE_RULES
from sensorlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    RuleIndex,
    UrlFilter,
    url_host,
    url_path,
)
from sensorlake.llm.url_rules import UNWANTED_PAGES
from sensorlake.sources.tables import local_table
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    get_physical_plan,
    run_reference_sql,
    with_conflicting_columns,
)

# All URLs here are synthetic test data.
CASES = [
    (
        "https://A.Example.NET/en/1?x#y",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        ALLOW,
    ),
    ("https://example.net/EN/1", "example.net", "/EN/1", "net/", BLOCK),
    ("https://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
    ("https://example.net?to=/en/", "example.net", "", None, ALLOW),
    ("https://example.net:80/", "example.net:80", "/", None, ALLOW),
    ("https://internet/a.net/", "internet", "/a.net/", None, ALLOW),
    ("x://net/\n://example.org/fr/", "net", "/\n://example.org/fr/", "net/", BLOCK),
    ("http://É.example.com/de/#top", "É.example.com", "/de/", "example.com/de/", BLOCK),
    (
        "http://casino-x.example.org/fr/",
        "casino-x.example.org",
        "/fr/",
        "org/fr/",
        ALLOW,
    ),
    (
        "http://casino-x.example.org/en/",
        "casino-x.example.org",
        "/en/",
        "gambling",
        BLOCK,
    ),
    ("http://roads.example.org/casino/", "roads.example.org", "/casino/", None, ALLOW),
    (
        "http://adult-education.example/",
        "adult-education.example",
        "/",
        "exception",
        ALLOW,
    ),
    ("http://example.org/Setup.EXE", "example.org", "/Setup.EXE", "download", BLOCK),
    ("http://a.net/" + "b" * 2_000_000, "a.net", "/" + "b" * 2_000_000, "net/", BLOCK),
    ("example.net/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def create_pages_df(spark, urls):
    return with_conflicting_columns(
        local_table(spark, zip(urls), "url string").repartition(2)
    )


def test_longest_site_rule_takes_precedence_with_pattern_fallback(spark):
    pages_df = create_pages_df(spark, [case[0] for case in CASES])
    url_col = col("url")
    verdicts_df = UrlFilter.fit(SITE_RULES + UNWANTED_PAGES, pages_df).judge(pages_df)
    assert verdicts_df.columns == pages_df.columns
    assert_rows(
        verdicts_df.select(
            url_col, url_host(url_col), url_path(url_col), "rule", "verdict"
        ),
        CASES,
    )


def test_indexed_and_unindexed_verdicts_match(spark):
    rng = random.Random(0)
    fragments = ["a", "ab", "B", "é", "7", ".", ".", "/", "/", "-", "?"]
    rules = [
        Rule(
            rng.choice(["", "|", "||"])
            + "".join(rng.choices([*fragments, "*", "^", "^"], k=rng.randint(3, 5)))
            + rng.choice(["", "", "|"]),
            rng.choice([ALLOW, BLOCK]),
            host_only=rng.random() < 0.2,
            match_case=rng.random() < 0.5,
        )
        for _ in range(300)
    ]
    pages_df = create_pages_df(
        spark, ["x://" + "".join(rng.choices(fragments, k=9)) for _ in range(2000)]
    )
    indexed_filter = UrlFilter.fit(rules, pages_df)
    assert sum(token is not None for token in indexed_filter.filed_under) > 100
    unindexed_df = UrlFilter(indexed_filter.rules, (None,) * len(rules)).judge(pages_df)
    expected = collect_rows(unindexed_df.select("url", "rule", "verdict"))
    assert_rows(
        indexed_filter.judge(pages_df).select("url", "rule", "verdict"), expected
    )


def test_rule_is_indexed_by_rarest_whole_token_and_checked_only_on_candidate_urls(
    spark,
):
    urls = ["example.com/news/1", "example.com/shop/2", "other.com/news/3"]
    rules = [Rule("||example.com/shop/"), Rule("/news/arch*"), Rule("track")]
    url_filter = UrlFilter.fit(
        rules, create_pages_df(spark, [f"http://{url}" for url in urls])
    )
    assert url_filter.filed_under == ("shop", "news", None)
    candidates = RuleIndex(url_filter.filed_under).candidates(pa.array(urls))
    assert [url_indices.tolist() for _, url_indices in candidates] == [
        [1],
        [0, 2],
        [0, 1, 2],
    ]


def test_handles_empty_rules_and_empty_input(spark):
    pages_df = create_pages_df(spark, ["http://example.org/"])
    empty_df = create_pages_df(spark, [])
    verdicts_df = UrlFilter.fit([], pages_df).judge(pages_df, default=BLOCK)
    assert_rows(verdicts_df.select("rule", "verdict"), [(None, BLOCK)])
    assert_rows(
        UrlFilter.fit(SITE_RULES, empty_df).judge(empty_df).select("verdict"), []
    )


def test_site_rule_rejects_wildcards():
    with pytest.raises(ValueError):
        Rule.for_site(BLOCK, "*.example.org")


def test_job_matches_reference_sql_without_reading_html(spark, plant_dir):
    verdicts_df = jobs.url_verdicts(spark, plant_dir)
    assert "Exchange" not in get_physical_plan(
        verdicts_df
    ) and "html" not in get_physical_plan(verdicts_df)
    columns, expected = run_reference_sql(sql.LONGEST_SITE_RULES, plant_dir)
    assert_rows(verdicts_df.select(*columns), expected)
