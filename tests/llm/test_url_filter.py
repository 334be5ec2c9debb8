"""Tests comparing the range join of URLs and rules with brute-force rule matching."""

import random

from pyspark.sql.functions import spark_partition_id

from halfstar.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from halfstar.sources.tables import literal_table
from tests.llm.corpus import table, add_conflicting_columns
from tests.support import assert_same_rows, session_settings


def judged(spark, urls, rules, **options):
    pages_df = table(spark, "pages", [(n, url, None) for n, url in enumerate(urls)])
    return apply_url_rules(
        add_conflicting_columns(pages_df),
        literal_table(spark, rules, RULE_SCHEMA),
        **options,
    )


def find_best_matching_rule(host, path, rules):
    matches = [
        (len(domain + prefix), len(domain), action, domain + prefix)
        for action, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return max(matches)[:1:-1] if matches else (None, ALLOW)


def test_nested_rule_precedence_matches_brute_force(spark):
    rng = random.Random(0)

    def make_host_and_path(max_depth):
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "b", "é", "😀"], k=rng.randint(1, max_depth))
        )
        return host, "".join(rng.choices(["/", "/x", "/y"], k=rng.randrange(max_depth)))

    rules = [(rng.choice([ALLOW, BLOCK]), *make_host_and_path(3)) for _ in range(150)]
    url_parts = [make_host_and_path(5) for _ in range(2000)]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        result_df = judged(
            spark, [f"https://{host}{path}?q#f" for host, path in url_parts], rules
        )
        assert_same_rows(
            result_df,
            [
                (n, *parts, *find_best_matching_rule(*parts, rules))
                for n, parts in enumerate(url_parts)
            ],
        )


def test_skewed_host_is_spread_across_range_partitions_with_its_rules(spark):
    urls = [f"http://hot.example.net/{n}" for n in range(4000)]
    result_df = judged(spark, urls, [(BLOCK, "net", "/")])
    partition_counts = (
        result_df.groupBy(spark_partition_id(), "verdict").count().collect()
    )
    assert {row.verdict for row in partition_counts} == {BLOCK}
    assert (
        len(partition_counts) == 4
        and max(row["count"] for row in partition_counts) < 1600
    )


def test_handles_edge_case_rules_and_urls(spark):
    rules = [
        (BLOCK, None, "/"),
        (BLOCK, "", ""),
        (None, "A.org", None),
        ("Allow", "b.org", "/"),
    ]
    long_path = "/" + "p" * 200_000
    urls = [None, "a.org/", "ftp://X.a.ORG", "http://b.org", f"http://b.org{long_path}"]
    expected = [
        (0, "", "", None, "review"),
        (1, "", "", None, "review"),
        (2, "x.a.org", "", "a.org", BLOCK),
        (3, "b.org", "", None, "review"),
        (4, "b.org", long_path, "b.org/", ALLOW),
    ]
    assert_same_rows(judged(spark, urls, rules, default="review"), expected)


def test_handles_empty_pages_or_rules(spark):
    assert judged(spark, [], [(BLOCK, "net", "/")]).count() == 0
    assert_same_rows(
        judged(spark, ["http://a.net/"], []), [(0, "a.net", "/", None, ALLOW)]
    )
