"""Page rankings per host. A page is a request path without its query string."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros, when

from logtally.functions.times import MICROS_PER_SECOND
from logtally.functions.web import strip_query_string
from logtally.operators.ordered import with_neighbours
from logtally.operators.pagerank import pagerank
from logtally.operators.ranking import top_with_totals
from logtally.operators.spans import IDLE_SECONDS
from logtally.operators.validation import distinct_requests, valid_requests
from logtally.sources.tables import read_table


def top_pages_per_host(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each host's ``top_n`` most requested pages with bytes, failures and request share."""
    requests_df = valid_requests(read_table(spark, data_dir, "access_log"))
    top_pages_df = top_with_totals(
        requests_df.withColumn("page", strip_query_string("url_path")),
        ["hostname"],
        "page",
        top_n,
        requests=count("*"),
        bytes=F.sum("bytes"),
        failures=count_if(col("httpcode").between(400, 599)),
    )
    share = col("requests") / col("whole.requests")
    return (
        top_pages_df.withColumn("share", share)
        .withColumnRenamed("rank", "page_rank")
        .drop("whole")
    )


def page_importance(
    spark: SparkSession, data_dir: str, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over each host's graph of client page transitions."""
    transitions_df = page_moves(read_table(spark, data_dir, "access_log"))
    scores_df = pagerank(
        transitions_df.toDF("graph", "node", "target", "weight"), iterations, damping
    )
    return scores_df.toDF("hostname", "page", "score")


def page_moves(access_log_df: DataFrame) -> DataFrame:
    """Count client transitions from ``page`` to ``next_page`` for each host.

    ``next_page`` is null if the client requested the same page again, exceeded the idle timeout or
    made no further requests.
    """
    requests_df = distinct_requests(
        access_log_df,
        "hostname",
        "ip",
        unix_micros("event_time").alias("micros"),
        strip_query_string("url_path").alias("page"),
    )
    next_request = col("following")
    is_same_session = (
        next_request["micros"] - col("micros") <= IDLE_SECONDS * MICROS_PER_SECOND
    )
    next_page = when(
        is_same_session & (next_request["page"] != col("page")), next_request["page"]
    )
    return (
        with_neighbours(requests_df, ["hostname", "ip"], ["micros", "request_id"])
        .groupBy("hostname", "page", next_page.alias("next_page"))
        .count()
    )
