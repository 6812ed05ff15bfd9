"""URL filter tests. All pages and URLs are synthetic."""

from collections import Counter

import pytest

from tests.comparison import assert_same_rows, collect_spark_rows
from tests.llm.corpus import (
    write_corpus_tables,
    run_duckdb_query,
    read_table_rows,
    with_conflicting_columns,
)
from tillgate.llm.queries import URL_RULES_SQL, url_verdicts
from tillgate.llm.url_filter import extract_alias_urls, classify_urls, build_rule_table


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "page_id long, url string, html string")
    )


def make_canonical_html(target: str) -> str:
    return f'<head><link rel="canonical" href="{target}"></head>'


@pytest.mark.parametrize(
    ("tags", "targets"),
    [
        (
            ["LINK HREF=../b?x=1&amp;y=2 REL='nofollow Canonical'"],
            ["http://a.test/b?x=1&y=2"],
        ),
        (
            ['meta content="0; URL=\'//b.test/\'" http-equiv="Refresh"'],
            ["http://b.test/"],
        ),
        (
            ['base href="http://c.test/d/"', 'link rel="canonical" href="e"'],
            ["http://c.test/d/e"],
        ),
        (
            [
                'meta http-equiv="refresh" content="30"',
                'link rel="icon" href="/canonical.png"',
            ],
            [],
        ),
        (['link rel="canonical" href="http://["', 'link rel="canonical"'], []),
    ],
)
def test_alias_urls_are_resolved_against_page_url(tags, targets):
    assert extract_alias_urls("http://a.test/dir/page", tags) == targets


def test_url_rules_match_reference_sql(spark, sample_dir, tmp_path):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://NET/",
        "http://planet/",
        "http://a.net:80/",
    ]
    urls += [
        "http://a.net?x=/",
        "x?y://É.Example.NET/en/\n#/",
        "http://example.net/EN/",
    ]
    urls += ["http://a.org/fr/?u=http://b.net/"]
    rows = read_table_rows(sample_dir, "pages", "url", "html") + [
        (url, None) for url in urls
    ]
    pages_df = make_pages_df(
        spark, [(page_id, *row) for page_id, row in enumerate(rows)]
    )
    result_df = url_verdicts(spark, write_corpus_tables(tmp_path, pages=pages_df))
    expected = run_duckdb_query(URL_RULES_SQL, pages=pages_df.select("page_id", "url"))
    for row in expected:
        row |= {
            "verdict": (
                "block" if row["rule"] in ("net/", "example.com/de/") else "allow"
            ),
            "blocked_alias": None,
        }
    assert_same_rows(collect_spark_rows(result_df), expected)


def test_blocks_propagate_through_aliases_except_to_allowlisted_pages(spark):
    rules = [
        ("block", "bad.test"),
        ("allow", "good.test/"),
        ("block", "good.test/"),
        ("allow", "bad.test/ok/"),
    ]
    cases = [
        (
            "http://mirror.test/1",
            make_canonical_html("https://BAD.test/uncrawled#top"),
            "block",
        ),
        (
            "http://short.test/",
            '<meta http-equiv=refresh content="0;url=http://mirror.test/1">',
            "block",
        ),
        ("http://good.test/", make_canonical_html("http://mirror.test/1"), "allow"),
        ("http://bad.test/2", make_canonical_html("http://original.test/"), "block"),
        ("http://original.test/", None, "block"),
        ("http://original.test/?other", "", "allow"),
        ("http://friend.test/", make_canonical_html("http://bad.test/ok/"), "allow"),
        (
            "http://quoting.test/",
            "<!-- {0} --><script>{0}</script>".format(
                make_canonical_html("//bad.test")
            ),
            "allow",
        ),
        (
            "http://long.test/",
            "<p>text <link " * 100_000 + make_canonical_html("//bad.test"),
            "block",
        ),
        ("http://hop.test/0", None, "block"),
        (None, make_canonical_html("http://bad.test/"), "allow"),
        *[
            (f"http://hub.test/{i}", make_canonical_html("http://short.test/"), "block")
            for i in range(200)
        ],
    ]
    redirects = [
        (f"http://hop.test/{hop}", f"http://hop.test/{hop + 1}") for hop in range(40)
    ]
    redirects += [
        ("http://hop.test/40", "http://hop.test/7"),
        ("http://hop.test/40", "http://www.bad.test/"),
        (None, "//x"),
    ]
    rows = [
        (page_id or None, url, html) for page_id, (url, html, _) in enumerate(cases)
    ] * 2
    classified_df = classify_urls(
        make_pages_df(spark, rows),
        build_rule_table(spark, rules),
        spark.createDataFrame(redirects, ["url", "target"]),
    )
    actual = classified_df.collect()
    expected = [
        (page_id or None, verdict) for page_id, (_, _, verdict) in enumerate(cases)
    ] * 2
    assert Counter((row.page_id, row.verdict) for row in actual) == Counter(expected)
    assert {row.blocked_alias for row in actual if row.host == "hub.test"} == {
        "bad.test/uncrawled"
    }


def test_handles_empty_page_or_rule_table(spark):
    assert (
        classify_urls(
            make_pages_df(spark, []), build_rule_table(spark, [("block", "net/")])
        ).collect()
        == []
    )
    assert (
        classify_urls(
            make_pages_df(spark, [(1, "http://a.net/", "")]),
            build_rule_table(spark, []),
        )
        .first()
        .verdict
        == "allow"
    )
