import pytest

from caremill.llm import jobs, plain_sql, urls
from caremill.llm.tables import SCHEMAS
from tests.llm.texts import add_conflicting_columns
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows_equal,
    executed_plan,
    make_df,
    to_tuples,
)

# Synthetic URLs mapped to their expected host, path and longest matching rule.
URL_PARSE_CASES = {
    None: ("", "", None),
    "": ("", "", None),
    "example.org/es/": ("", "", None),
    "http://example.org": ("example.org", "", None),
    "http://example.org?q=/es/": ("example.org", "", None),
    "HTTP://ÄB.Example.ORG/ES/1#/es/": ("Äb.example.org", "/ES/1", "org/"),
    "x://org/a://b\nc": ("org", "/a://b\nc", "org/"),
    "http://a.example.org/es/?x": ("a.example.org", "/es/", "example.org/es/"),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
    "http://example.com:80/de/": ("example.com:80", "/de/", None),
    "http://example.com/de/"
    + "a1/" * 20_000: ("example.com", "/de/" + "a1/" * 20_000, "com/de/"),
}


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    rows = [(None, url) for url in [*URL_PARSE_CASES, *URL_PARSE_CASES]]
    pages = add_conflicting_columns(make_df(spark, SCHEMAS["pages"], rows))
    result_df = urls.filter_urls(
        pages, jobs.URL_RULES, settings=urls.TreeSettings(depth=2)
    )
    verdicts = {rule.name: rule.verdict for rule in jobs.URL_RULES}
    assert_rows_equal(
        result_df.select(
            "url", "host", "path", "rule", "verdict", "shape", "_key_hash"
        ),
        [
            (
                u,
                *URL_PARSE_CASES[u],
                verdicts.get(URL_PARSE_CASES[u][2], "allow"),
                "extra",
                "extra",
            )
            for _, u in rows
        ],
    )


def test_templates_are_generalised_merged_and_blocked_by_purity(spark):
    def make_url_rows(
        host: str, path: str, n_bad: int, n_good: int, n_unlabelled: int = 1
    ) -> list[tuple]:
        labels = [True] * n_bad + [False] * n_good + [None] * n_unlabelled
        slugs = (f"{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(len(labels)))
        return [
            (f"http://{host}{path.format(n=n, slug=slug, key=f'{n + 1:016x}')}", label)
            for n, (slug, label) in enumerate(zip(slugs, labels, strict=True))
        ]

    rows = [
        *make_url_rows("a.test", "/tag/{slug}/page{n}", 30, 0),
        *make_url_rows("a.test", "/search/{slug}/page{n}", 9, 0),
        *make_url_rows("a.test", "/news/{key}.html", 1, 80),
        *make_url_rows("a.test", "/forum/{n}", 10, 20),
        *make_url_rows("a.test", "/shop/{n}", 0, 0, 5),
        *make_url_rows("b.test", "/tag/{slug}/page{n}", 0, 30),
        *make_url_rows("c.test", "/{n}", 2, 0),
        ("http://a.test/tag/safe/page1", None),
    ]
    rules = [urls.UrlRule("allow", "a.test", "/tag/safe/")]
    result_df = urls.filter_urls(
        make_df(spark, "url string, bad boolean", rows), rules, "bad"
    )
    unlabelled_df = result_df.where("bad IS NULL").select(
        "host", "template", "rule", "verdict"
    )
    assert "Python" not in executed_plan(unlabelled_df)
    assert set(to_tuples(unlabelled_df)) == {
        ("a.test", "/{search,+1}/*/page<n>", None, "block"),
        ("a.test", "/{search,+1}/*/page<n>", "a.test/tag/safe/", "allow"),
        ("a.test", "/news/<id>.html", None, "allow"),
        ("a.test", "/forum/<n>", None, "allow"),
        ("a.test", "/shop/<n>", None, "allow"),
        ("b.test", "/tag/*/page<n>", None, "allow"),
        ("c.test", "/*", None, "allow"),
    }


def test_empty_input_returns_no_rows_and_invalid_verdict_raises(spark):
    assert urls.filter_urls(make_df(spark, SCHEMAS["pages"], [])).isEmpty()
    with pytest.raises(ValueError):
        urls.UrlRule("deny", "test")


def test_job_applies_rules_and_assigns_verdict_to_every_page(spark, sample_dir):
    result = (
        jobs.page_url_verdicts(spark, sample_dir).drop("template", "purity").toArrow()
    )
    rule_matches = result.filter(result["rule"].is_valid())
    assert_matches_sql(rule_matches, sample_dir, plain_sql.RULED_PAGE_VERDICTS)
    assert_matches_sql(
        result.select(["page_id"]), sample_dir, "SELECT page_id FROM pages"
    )
    assert set(result["verdict"].to_pylist()) == {"allow", "block"}


def test_job_blocks_spam_templates_but_not_isolated_spam_pages(spark, tmp_path):
    spam_html, clean_html = (
        "<p>buy### now$$$</p>",
        "<p title='####'>An ordinary sentence.</p>",
    )
    pages = [
        *(
            (f"http://a.test/junk/{n}", spam_html if n else None, "block")
            for n in range(20)
        ),
        *(
            (f"http://a.test/news/{n}", clean_html if n else spam_html, "allow")
            for n in range(20)
        ),
        *((f"http://best-casino.test/{n}", clean_html, "block") for n in range(20)),
        *(
            (f"http://roads.test/{n}", clean_html if n else "", "allow")
            for n in range(20)
        ),
    ]
    rows = [(n, url, html) for n, (url, html, _) in enumerate(pages)]
    add_rows(tmp_path, "pages", make_df(spark, SCHEMAS["pages"], rows).toArrow())
    result_df = jobs.page_url_verdicts(spark, str(tmp_path)).select(
        "page_id", "verdict"
    )
    assert_rows_equal(
        result_df, [(n, verdict) for n, (*_, verdict) in enumerate(pages)]
    )
