"""Tests that the range-join URL filter matches brute-force rule matching. All URLs are synthetic."""

import random
import re

import pytest

from faultline.llm.__main__ import main
from faultline.llm.statements import URL_VERDICTS_SQL
from faultline.llm.url_filter import apply_url_rules
from tests.helpers import assert_rows, make_df
from tests.llm.brute_force import lower
from tests.llm.samples import query_table, with_conflicting_columns

OUTPUT_COLUMNS = "url", "host", "path", "rule", "verdict"


def run_url_filter(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        make_df(spark, zip(urls), "url string").repartition(3)
    )
    rules_df = make_df(spark, rules, "host string, path string, verdict string")
    return apply_url_rules(pages_df, rules_df, **options)


def brute_force_url_filter(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{lower(host)}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule_name = max(matching_rules, default=("allow", None))
    return url, lower(host), path, rule_name, verdict


def test_handles_nested_rules_and_skewed_urls_across_ranges(spark, at_scale):
    rng = random.Random(1)

    def make_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def make_path():
        return "".join(
            rng.choices(["/", "/a", "/ab", "/.", "/🔧"], k=rng.randint(0, 3))
        )

    rules = [
        (make_host(), make_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    urls = [
        f"http://{make_host()}{make_path()}{rng.choice(['', '?/a', '#/a'])}"
        for _ in range(600)
    ]
    urls += [f"http://{rules[0][0]}{rules[0][1]}"] * 300
    expected = [brute_force_url_filter(url, rules) for url in urls]
    assert len({row[3] for row in expected}) > 40
    assert_rows(run_url_filter(spark, urls, rules).select(*OUTPUT_COLUMNS), expected)


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("org", "/", "allow"),
        ("Example.org", "/es/", "allow"),
        ("example.org", "/es/", "block"),
        ("site.net", None, "allow"),
        *[
            (None, "/", "allow"),
            ("", "", "allow"),
            ("com", "", None),
            ("org", "example", "allow"),
        ],
    ]
    long_path = "/es/" + "x" * 500_000
    expected = [
        (None, "", "", None, "block"),
        ("", "", "", None, "block"),
        ("example.org/es/", "", "", None, "block"),
        (
            "x://WWW.Example.ORG/es/1#a",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("x://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("x://anexample.org/es/", "anexample.org", "/es/", "org/", "allow"),
        ("x://example.org?/es/", "example.org", "", None, "block"),
        ("x://É.com/a\nb://c.org/", "É.com", "/a\nb://c.org/", None, "block"),
        *[("://m.site.net", "m.site.net", "", "site.net", "allow")] * 2,
        (
            f"x://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
    ]
    result_df = run_url_filter(
        spark, [row[0] for row in expected], rules, default="block"
    )
    assert_rows(
        result_df.select(*OUTPUT_COLUMNS, "key", "count"),
        [(*r, "mine", "mine") for r in expected],
    )


def test_handles_empty_urls_or_rules(spark):
    assert run_url_filter(spark, [], [("org", "/", "block")]).isEmpty()
    assert_rows(
        run_url_filter(spark, ["x://a.org/"], []).select("rule", "verdict"),
        [(None, "allow")],
    )


def test_rejects_unknown_verdict(spark):
    with pytest.raises(Exception, match="allow or block"):
        run_url_filter(spark, [], [("org", "/", "maybe")])


def test_cli_job_matches_reference_sql(spark, sample_dir, tmp_path):
    main(["url_verdicts", sample_dir, f"{tmp_path}/verdicts"])
    expected = query_table(sample_dir, "pages", URL_VERDICTS_SQL)
    assert_rows(spark.read.parquet(f"{tmp_path}/verdicts"), expected)
