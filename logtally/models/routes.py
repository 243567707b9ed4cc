"""Learn route templates such as ``/goods/{id}`` and ``/topics/{name}`` from request paths.

A path segment is replaced with a placeholder if it matches an ID pattern, or if many distinct
values were served in its context: the same host, path prefix, path depth and file extension. A
value with a large share of its context's traffic is kept as a separate route. Each replacement
merges the contexts of the segments after it, so learning iterates until convergence. The first
segment identifies a site section and is never replaced with a learned placeholder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    call_function,
    col,
    collect_set,
    concat,
    count,
    count_if,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    split,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from logtally.functions.columns import alias_columns
from logtally.functions.web import strip_query_string
from logtally.operators.validation import valid_requests
from logtally.sources.tables import read_table
from logtally.storage import materialize, release

ID = "{id}"
NAME = "{name}"
KEPT_SHARE = 0.25

# Numbers, UUIDs and long hexadecimal digests that span a whole segment, ignoring any extension.
_ID_SEGMENT = (
    r"(?<=/)(?:\d++|\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}+)"
    r"(?=(?:\.\p{Alpha}\p{Alnum}{0,4})?(?:/|\z))"
)
_FILE_ENDING = r"(?<=.)\.\p{Alpha}\p{Alnum}{0,4}\z"


def route_template_mining(
    spark: SparkSession, data_dir: str, min_variants: int = 10
) -> DataFrame:
    """Aggregate requests, bytes and distinct pages per host and learned route.

    A segment is treated as a variable once a host has served ``min_variants`` distinct values in
    its context. Failed requests, such as scanner probes, count towards the route totals but are
    not used to learn templates.
    """
    if min_variants < 2:
        raise ValueError(f"a variable has at least two values, not {min_variants}")
    sum_exprs = [F.sum(name).alias(name) for name in ("requests", "bytes", "pages")]
    page_aggregates = {"requests": count("*"), "bytes": F.sum("bytes"), "pages": lit(1)}
    initial_routes = materialize(
        valid_requests(read_table(spark, data_dir, "access_log"))
        .groupBy("hostname", strip_query_string("url_path").alias("page"))
        .agg(
            *alias_columns(page_aggregates),
            count_if(col("httpcode").between(200, 399)).alias("served"),
        )
        .groupBy("hostname", regexp_replace("page", _ID_SEGMENT, ID).alias("route"))
        .agg(*sum_exprs, F.sum("served").alias("served"))
    )
    return (
        learn_routes(initial_routes, min_variants)
        .groupBy("hostname", "route")
        .agg(*sum_exprs)
    )


def learn_routes(routes: DataFrame, min_variants: int) -> DataFrame:
    """Convert each ``route`` to a template, using ``hostname`` and the ``served`` request count."""
    route_template = array_join(transform(_segments(), _generalise), "/")
    while True:
        segments = _explode_segments(routes)
        variable_segments = materialize(_find_variable_segments(segments, min_variants))
        if variable_segments.isEmpty():
            return routes
        variable_positions = (
            segments.join(variable_segments, ["context", "segment"], "left_semi")
            .groupBy("route_id")
            .agg(collect_set("position").alias("positions"))
        )
        routes = materialize(
            routes.withColumn("route_id", _route_id())
            .join(variable_positions, "route_id", "left")
            .withColumn("route", route_template)
            .select(*routes.columns)
        )
        release(variable_segments)


def _find_variable_segments(segments: DataFrame, min_variants: int) -> DataFrame:
    """Return the ``context`` and ``segment`` pairs that still need a placeholder."""
    served = col("served")
    segment_counts = segments.groupBy("context", "segment").agg(
        F.sum(served).alias("served")
    )
    variable_contexts = (
        segment_counts.groupBy("context")
        .agg(count_if(served > 0).alias("variants"), F.sum(served).alias("traffic"))
        .filter(col("variants") >= min_variants)
    )
    should_replace = (served < KEPT_SHARE * col("traffic")) & ~col(
        "segment"
    ).startswith(NAME)
    return (
        segment_counts.join(variable_contexts, "context")
        .filter(should_replace)
        .select("context", "segment")
    )


def _explode_segments(routes: DataFrame) -> DataFrame:
    """Return one row per candidate segment after a route's first, with its ``context`` hash."""
    position = col("position")
    prefix = call_function("substring_index", col("route"), lit("/"), position)
    context_hash = xxhash64("hostname", prefix, "depth", _file_ending(col("segment")))
    return (
        routes.withColumns({"route_id": _route_id(), "depth": size(_segments())})
        .select("*", posexplode(_segments()).alias("position", "segment"))
        .filter(
            (position > 1) & (col("segment") != "") & ~col("segment").startswith(ID)
        )
        .select(
            "route_id", position, "segment", context_hash.alias("context"), "served"
        )
    )


def _generalise(segment: Column, position: Column) -> Column:
    is_variable = array_contains("positions", position)
    return when(is_variable, concat(lit(NAME), _file_ending(segment))).otherwise(
        segment
    )


def _segments() -> Column:
    return split("route", "/")


def _route_id() -> Column:
    """Hash host and route into a surrogate key, keeping kilobyte-long routes off segment rows."""
    return unhex(sha2(to_json(array("hostname", "route")), 256))


def _file_ending(segment: Column) -> Column:
    return regexp_extract(segment, _FILE_ENDING, 0)
