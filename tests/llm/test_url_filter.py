"""Test URL rule matching against a brute-force scan of every rule for every URL."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from logtally.llm.ranges import KeyRanges
from logtally.llm.url_filter import apply_url_rules
from tests.llm.support import table
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def test_edge_case_urls_and_rules(spark):
    rules = [
        ("com", "/", "allow"),
        ("Example.com", "/en/", "block"),
        ("www.example.com", "/en/", "allow"),
        ("tie.org", None, "allow"),
        ("tie.org", "", "block"),
        ("org", "/abc", "allow"),
        (None, "/", "block"),
        ("", "", "block"),
        ("net", "/", None),
    ]
    cases = [
        (None, "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (
            "http://EXAMPLE.com/en/A?q=/",
            "example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        (
            "x://a.www.example.com/en/#",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://example.com?u=http://b.com/", "example.com", "", None, "allow"),
        ("http://É.tie.org/abc\nd", "É.tie.org", "/abc\nd", "tie.org", "block"),
        ("http://a.net/" + "p" * 9000, "a.net", "/" + "p" * 9000, None, "allow"),
    ]
    pages_df = table(spark, [(None, url) for url, *_ in cases] * 2, PAGES_SCHEMA)
    verdicts_df = apply_url_rules(pages_df, table(spark, rules, RULES_SCHEMA))
    assert_same_rows(verdicts_df, [(None, *expected) for _, *expected in cases] * 2)


def test_rules_match_across_range_partitions_with_skewed_urls(spark):
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", "a-b", "l" * 100], k=rng.randint(1, 4))
        return ".".join(labels), "/" + "".join(rng.choices("/a.", k=rng.randint(0, 4)))

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(200)
    }
    urls = [generate_host_and_path() for _ in range(600)] + [next(iter(rules))] * 300
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for (domain, prefix), verdict in rules.items()
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected.append(
            (
                page_id,
                host,
                path,
                *max(matching_rules, default=(0, 0, None, "block"))[2:],
            )
        )
    pages_df = table(
        spark, enumerate(f"https://{host}{path}" for host, path in urls), PAGES_SCHEMA
    )
    rules_df = table(
        spark, [(*rule, verdict) for rule, verdict in rules.items()], RULES_SCHEMA
    )
    assert_same_rows(
        apply_url_rules(pages_df, rules_df, "block", range_urls=90), expected
    )


def test_salting_splits_hot_key_across_ranges(spark):
    key = when(col("id") % 3 == 0, 500).otherwise(col("id"))
    keys_df = spark.range(9000).select(key, "id", lit(1)).toDF("key", "salt", "weight")
    ranges = KeyRanges.balanced(keys_df, 500)
    range_sizes_df = keys_df.groupBy(ranges.of(col("key"), col("salt"))).count()
    assert range_sizes_df.agg(F.max("count")).first()[0] < 1200


def test_empty_tables(spark):
    pages_df = table(spark, [(1, "a://b/c")], PAGES_SCHEMA)
    rules_df = table(spark, [("b", "", "block")], RULES_SCHEMA)
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
    assert_same_rows(
        apply_url_rules(pages_df, rules_df.limit(0)), [(1, "b", "/c", None, "allow")]
    )
    with pytest.raises(ValueError, match="default verdict"):
        apply_url_rules(pages_df, rules_df, "maybe")
