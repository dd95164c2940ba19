import random
import re

import duckdb
import pytest

from roomair.llm.queries import URL_RULES, url_verdicts
from roomair.llm.statements import URL_VERDICTS_SQL
from roomair.llm.url_filter import evaluate_urls, build_rule_table
from tests.compare import assert_same_rows
from tests.llm.samples import table, sorted_rows

PAGE_COLUMNS = ("page_id", "url")


def brute_force_filter(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
    matches = [
        (len(rule_host + rule_path), verdict, len(rule_host), rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    _, verdict, _, rule = max(matches, default=(0, "allow", 0, None))
    return host, path, rule, verdict


def test_parses_and_evaluates_edge_case_urls(spark):
    long_host = "a." * 3000 + "net"
    cases = {
        "https://WWW.Example.NET/en/x?q=/#y": (
            "www.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net/en": ("example.net", "/en", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x://É.example.com/de/a\nb#http://org/fr/": (
            "É.example.com",
            "/de/a\nb",
            "example.com/de/",
            "block",
        ),
        "://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        "file:///net/": ("", "/net/", None, "allow"),
        f"http://{long_host}{'/x' * 50_000}": (
            long_host,
            "/x" * 50_000,
            "net/",
            "block",
        ),
        **dict.fromkeys(["example.net/", "", None], ("", "", None, "allow")),
    }
    rows = [(None, url) for url in cases] * 2
    result_df = evaluate_urls(
        table(spark, rows, PAGE_COLUMNS), build_rule_table(spark, URL_RULES)
    )
    assert sorted_rows(result_df) == sorted_rows(
        (None, url, *cases[url]) for _, url in rows
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_colliding_prefixes_and_tied_rules_match_brute_force(spark):
    rng = random.Random(0)

    def random_host_and_path(min_labels):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(min_labels, 4))
        )
        return (
            host,
            ("/" + "".join(rng.choices("xy/", k=5)))[: rng.randint(min_labels - 1, 6)],
        )

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path(2)) for _ in range(300)
    ] + [("block", "c", "")]
    rows = [
        (page_id, "http://" + "".join(random_host_and_path(1)))
        for page_id in range(600)
    ]
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", "/"),
        (None, "a", "/"),
        ("maybe", "b", "/"),
    ]
    rules_df = spark.createDataFrame(
        rules + invalid_rules, "verdict string, host string, path string"
    )
    result_df = evaluate_urls(
        table(spark, rows, PAGE_COLUMNS), rules_df, prefix_bytes=1
    )
    assert sorted_rows(result_df) == sorted_rows(
        (*row, *brute_force_filter(row[1], rules)) for row in rows
    )


def test_handles_empty_page_or_rule_table(spark):
    assert (
        evaluate_urls(
            table(spark, [], PAGE_COLUMNS), build_rule_table(spark, URL_RULES)
        ).collect()
        == []
    )
    result_df = evaluate_urls(
        table(spark, [(1, "http://net/")], PAGE_COLUMNS),
        build_rule_table(spark, []),
        default="block",
    )
    assert sorted_rows(result_df.select("rule", "verdict")) == [(None, "block")]


def test_url_verdicts_match_reference_sql(spark, test_data):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(test_data / "sf0.01" / "pages.parquet")
        ).create_view("pages")
        expected = connection.sql(URL_VERDICTS_SQL).to_arrow_table()
    assert_same_rows(url_verdicts(spark, test_data / "sf0.01").toArrow(), expected)
