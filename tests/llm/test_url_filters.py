"""Tests for URL rules against reference SQL and hand-computed results. The URLs are synthetic."""

from __future__ import annotations

from barsmith.llm import queries
from barsmith.llm.url_filters import (
    UrlRule,
    index_rules,
    evaluate_urls,
    create_rule_table,
)
from tests.compare import assert_rows
from tests.llm.corpus import sql, table, with_conflicting_columns

PAGES = "page_id bigint, url string, host string"


def test_url_verdicts_query_matches_reference_sql_on_dataset_and_edge_case_urls(
    spark, data_dir, tmp_path
):
    urls = [
        None,
        "",
        "example.org/es/",
        "http://ORG",
        "http://A.Example.ORG/en/10?x#y",
        "x://İ.com/de/\n",
        "://org/",
    ]
    urls += [
        "http://notexample.org/es/",
        "http://example.org:80/es/",
        "http://a.com?u=http://b.com/de/",
    ]
    urls += [
        "http://spam.org/",
        "http://spam-casino.net/",
        "http://spammer.net/spam",
        "http://a.com/DE/",
    ]
    rows = sql("SELECT page_id, url FROM pages", data_dir) + list(
        enumerate(urls, -len(urls))
    )
    table(spark, PAGES, rows).drop("host").toPandas().to_parquet(
        tmp_path / "pages.parquet"
    )
    assert_rows(
        queries.url_verdicts(spark, tmp_path), sql(queries.URL_VERDICTS_SQL, tmp_path)
    )


def test_handles_wildcards_priorities_ties_and_edge_case_rows(spark):
    rules = [
        UrlRule("block", "ad*.example.com"),
        UrlRule("block", "*", "/*.exe^"),
        UrlRule("allow", "example.net", "/a+b(c)"),
        UrlRule("block", "example.net", "/a+b(c)"),
        UrlRule("allow", "ORG", None, 1),
        UrlRule("block", "*x*y*"),
        UrlRule("block", None),
        UrlRule(None, "*"),
    ]
    expected = {
        "http://x.ads.example.com": ("ad*.example.com", "block"),
        "http://bad.example.com/": (None, "review"),
        "http://example.com/files/setup.exe?x": ("*/*.exe^", "block"),
        "http://example.com/setup.exercise": (None, "review"),
        "http://example.org/setup.exe": ("org", "allow"),
        "http://example.net/a+b(c)d": ("example.net/a+b(c)", "block"),
        "http://example.net/aab(c)": (None, "review"),
        "http://axbyc/": ("*x*y*", "block"),
        "http://example.com/" + "long/" * 20_000 + "a.exe": ("*/*.exe^", "block"),
        None: (None, "review"),
    }
    pages_df = with_conflicting_columns(
        table(spark, PAGES, [*enumerate(expected), *enumerate(expected), (None, None)])
    )
    verdicts_df = evaluate_urls(
        pages_df, create_rule_table(spark, rules * 2), "review"
    ).select("page_id", "rule", "verdict")
    assert_rows(
        verdicts_df,
        [(page_id, *result) for page_id, result in enumerate(expected.values())] * 2
        + [(None, None, "review")],
    )


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    tokens_df = table(
        spark,
        "token string",
        [("org",)] * 3 + [("example",)] * 2 + [("/es",), ("/en",)] + [("/en",)] * 3,
    )
    rules_df = create_rule_table(
        spark, [*queries.SITE_RULES[:3], UrlRule("block", "*spam*")]
    )
    expected = [
        ("org/", "org"),
        ("example.org/es/", "/es"),
        ("example.org/en/1", "example"),
        ("*spam*", ""),
    ]
    assert_rows(index_rules(rules_df, tokens_df).select("rule", "token"), expected)


def test_handles_empty_page_and_rule_tables(spark):
    assert (
        evaluate_urls(
            table(spark, PAGES, []), create_rule_table(spark, queries.SITE_RULES)
        ).collect()
        == []
    )
    assert (
        evaluate_urls(
            table(spark, PAGES, [(1, "a://b/")]), create_rule_table(spark, [])
        )
        .first()
        .verdict
        == "allow"
    )
