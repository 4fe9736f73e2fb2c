"""Test the range join between URLs and rules against brute-force rule matching."""

import random
import re

from pyspark.sql import functions as F

from tallyrail.llm.url_filter import apply_url_rules, with_matching_prefixes
from tests.helpers import assert_same_rows, physical_plan, collect_sorted_rows
from tests.llm.corpus import table, with_conflicting_columns

RULE_SCHEMA = "host string, path string, verdict string"


def get_url_verdicts(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        table(spark, "pages", [(None, url) for url in urls])
    )
    result_df = apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULE_SCHEMA), **options
    )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", physical_plan(result_df)
    )
    return collect_sorted_rows(result_df, "url", "host", "path", "rule", "verdict")


def test_deeply_nested_rules_match_brute_force(spark):
    rng = random.Random(8)

    def generate_address(max_labels, max_path_length):
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(rng.choices("x/é", k=rng.randrange(max_path_length)))

    rules = [
        (*generate_address(3, 4), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    addresses = [generate_address(4, 7) for _ in range(1_500)]
    expected = []
    for host, path in addresses:
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        *_, rule, verdict = max(matching_rules, default=(None, "allow"))
        expected.append((f"s://{host}{path}", host, path, rule, verdict))
    assert_same_rows(
        get_url_verdicts(spark, [row[0] for row in expected], rules), expected
    )


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("ORG", "/", "allow"),
        ("x.org", "/A", "allow"),
        ("x.org", "/A", "block"),
        ("net", None, "allow"),
        (None, "/", "allow"),
        ("com", "/", None),
        ("com", "/?q", "allow"),
    ]
    long_path = "/" + "a" * 200_000
    expected = [
        (None, "", "", None, "block"),
        ("", "", "", None, "block"),
        ("x.org/A", "", "", None, "block"),
        ("HTTP://W.X.Org/A1?b#c", "w.x.org", "/A1", "x.org/A", "block"),
        ("http://x.org/a", "x.org", "/a", "org/", "allow"),
        ("http://x.org/a", "x.org", "/a", "org/", "allow"),
        ("http://xx.org/A", "xx.org", "/A", "org/", "allow"),
        ("http://x.org?to=http://y.net/", "x.org", "", None, "block"),
        ("http://x.org:80/", "x.org:80", "/", None, "block"),
        ("http://É.net", "É.net", "", "net", "allow"),
        ("http://x.com/?q", "x.com", "/", None, "block"),
        (f"http://org{long_path}", "org", long_path, "org/", "allow"),
    ]
    assert_same_rows(
        get_url_verdicts(spark, [row[0] for row in expected], rules, default="block"),
        expected,
    )


def test_uses_default_verdict_without_rules(spark):
    assert get_url_verdicts(spark, ["s://a/b"], []) == [
        ("s://a/b", "a", "/b", None, "allow")
    ]


def test_hot_host_does_not_skew_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys_df = spark.range(8_000).selectExpr("concat('org.hot./', id) AS key")
    prefixes_df = spark.createDataFrame(
        [("org.", 1), ("org.hot.", 2)], "key string, value int"
    )
    partition_counts_df = (
        with_matching_prefixes(keys_df, prefixes_df)
        .groupBy(F.spark_partition_id(), "stack")
        .count()
    )
    _, stacks, sizes = zip(*partition_counts_df.collect(), strict=True)
    assert all(stack == [1, 2] for stack in stacks) and sum(sizes) == 8_000 > 3 * max(
        sizes
    )
