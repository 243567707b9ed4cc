"""Allow or block URLs by host and path rules, using a sort-merge range join.

Reversing the labels of ``www.example.com`` gives ``com.example.www.``, so a domain and all its
subdomains share a key prefix and form an interval of the sorted keys. These intervals are either
nested or disjoint, so scanning rules and URLs in key order only needs a stack of open intervals.
The first pass matches each URL's host to domains with rules, and the second matches its path.

Rules are never broadcast, so the rule table can be as large as the crawl. Range partitions are
balanced by URL count, and skewed hosts or URLs are salted across several tasks.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    rpad,
    split,
    struct,
    translate,
)

from logtally.functions.columns import union_all
from logtally.llm.ranges import KeyRanges
from logtally.storage import materialize

ALLOW, BLOCK = "allow", "block"
URLS_PER_RANGE = 1_000_000

# Range boundaries use only this many leading characters of a key, which limits their size.
_RANGE_KEY_LENGTH = 96
_MAX_UNICODE_CHAR = "\U0010ffff"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    range_urls: int = URLS_PER_RANGE,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, matched ``rule`` and ``verdict`` for each ``url``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. Duplicate rows and null ids are preserved.

    A row of ``rules`` (``host``, ``path``, ``verdict``) matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest rule takes precedence, then the longest
    host, then ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.
    A null rule path is treated as empty. Rules with no host, or with a verdict other than
    ``allow`` or ``block``, are ignored.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW!r} or {BLOCK!r}")
    url = coalesce(make_valid_utf8("url"), lit(""))
    urls = materialize(
        pages.select(
            monotonically_increasing_id().alias("row"),
            "page_id",
            _lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
            regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        )
    )
    rules = _normalise_rules(rules)
    domains = rules.select(
        col("domain").alias("key"), col("domain").alias("match")
    ).distinct()
    hosts = urls.select(_domain_key(col("host")).alias("key"), "row", "path")
    paths = materialize(
        _prefix_join(hosts, domains, range_urls).select(
            _path_key("match").alias("key"), "row"
        )
    )
    matches = _prefix_join(
        paths, rules.select(_path_key("domain").alias("key"), "match"), range_urls
    )
    best_matches = matches.groupBy("row").agg(F.max("match").alias("match"))
    verdict = coalesce("match.verdict", lit(default)).alias("verdict")
    joined = urls.join(best_matches, "row", "left")
    return joined.select("page_id", "host", "path", "match.rule", verdict)


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by ``domain`` and ``path``; ``match`` sorts by precedence."""
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    match = struct(
        length(concat(host, path)).alias("length"),
        length(host).alias("host_length"),
        concat(host, path).alias("rule"),
        "verdict",
    )
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    keyed = valid_rules.select(_domain_key(host), path, match).toDF(
        "domain", "path", "match"
    )
    return keyed.groupBy("domain", "path").agg(F.max("match").alias("match"))


def _prefix_join(
    probes: DataFrame, prefixes: DataFrame, rows_per_range: int
) -> DataFrame:
    """Join each row of ``probes`` to the ``match`` of every prefix that its ``key`` starts with.

    Each prefix is replicated to every range partition that its interval overlaps.
    """
    range_key = left("key", lit(_RANGE_KEY_LENGTH))
    keys = probes.select(range_key, "row", lit(1)).toDF("key", "salt", "weight")
    ranges = KeyRanges.balanced(keys, rows_per_range)
    range_ids = ranges.between(
        range_key, rpad("key", _RANGE_KEY_LENGTH, _MAX_UNICODE_CHAR)
    )
    merged = union_all(
        [
            probes.withColumn("range", ranges.of(range_key, col("row"))),
            prefixes.withColumn("range", explode(range_ids)),
        ]
    )
    ordered = ranges.deal(merged, "key", asc_nulls_first("row")).drop("range")
    return ordered.mapInArrow(_match_sorted_prefixes, ordered.schema)


def _match_sorted_prefixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    prefix_stack: list[tuple[str, object]] = []
    for batch in batches:
        row_indices, matches = [], []
        for index, (key, match) in enumerate(
            zip(batch["key"].tolist(), batch["match"].tolist())
        ):
            while prefix_stack and not key.startswith(prefix_stack[-1][0]):
                prefix_stack.pop()
            if match is not None:
                prefix_stack.append((key, match))
            else:
                row_indices += [index] * len(prefix_stack)
                matches += [match for _, match in prefix_stack]
        col_index = batch.schema.get_field_index("match")
        match_col = pa.array(matches, batch["match"].type)
        yield batch.take(pa.array(row_indices, pa.int32())).set_column(
            col_index, "match", match_col
        )


def _domain_key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(domain_col: str) -> Column:
    """Build a ``domain#path`` key. Hosts never contain ``#``, so prefixes cannot span domains."""
    return concat(domain_col, lit("#"), "path")


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
