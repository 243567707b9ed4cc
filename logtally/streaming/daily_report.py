"""End-to-end pipeline from raw logs to a daily report. Each step reads the previous step's output.

::

    messages -> statistics -+-> six Avro outputs -> consumer -> serving table -+-> report
                    ^       +-> dead letters -> repairs -> recovered events ---+
                    +------------------------------------------+
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, unix_seconds

from logtally.functions.buckets import LABEL_OFFSET, UTC_DAY
from logtally.functions.columns import sum_if, union_all
from logtally.functions.times import DAY
from logtally.functions.web import is_server_error
from logtally.operators.rollup import rollup, with_label, with_second
from logtally.operators.series import host_timeline
from logtally.plans.dead_letters import DeadLetterReplay
from logtally.sinks.day_table import DayTable, with_day
from logtally.sources.tables import read_table, table_path
from logtally.statistic import BYTES, STATUS
from logtally.storage import output_folder
from logtally.streaming.consumers import create_consumer
from logtally.streaming.settings import JobSettings
from logtally.streaming.statistics import StatisticsJob


def logs_to_daily_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute both statistics, reprocess repaired dead letters, and build a daily report per host.

    Reruns with the same ``output`` are incremental and process only new messages.
    """
    folder = output_folder(spark, output, "daily-report")
    replay = DeadLetterReplay(folder / "repairs")
    settings = JobSettings("traffic", table_path(data_dir, "log_messages"), folder.path)
    statistics_job = StatisticsJob(spark, settings, replay.recovered.stream())
    consumer = create_consumer(statistics_job, folder / "serving", flush_seconds=1)
    with consumer.following():
        statistics_job.drain()
        replay.run(read_table(spark, statistics_job.folder.path, "dead_letters"))
        statistics_job.drain()

    daily = build_daily_host_report(consumer.totals.current(), replay.recovered.read())
    report = DayTable(folder / "report", daily.drop("day").schema.toNullable().toDDL())
    report.replace_days(daily)
    return report.read().drop("day")


def build_daily_host_report(
    serving_totals: DataFrame, recovered: DataFrame
) -> DataFrame:
    """Aggregate traffic, server errors and recovered requests per host and UTC ``day``."""
    is_status, is_bytes = (
        col("topic") == stat.topic(UTC_DAY) for stat in (STATUS, BYTES)
    )
    totals = with_second(serving_totals.filter(is_status | is_bytes))
    totals = totals.withColumn("second", col("second") + LABEL_OFFSET)
    second = unix_seconds("event_time").alias("second")
    recovered_events = recovered.select(second, "hostname", "letter_id")
    daily = rollup(
        union_all([totals, recovered_events]),
        UTC_DAY,
        ["hostname"],
        requests=sum_if(is_status, "total"),
        bytes=sum_if(is_bytes, "total"),
        recovered=count("letter_id"),
        n_5xx=sum_if(is_server_error(col("httpcode")), "total"),
    )
    prev_day_bytes = F.sum("bytes").over(host_timeline().rangeBetween(-DAY, -DAY))
    metrics = {
        "error_rate": try_divide("n_5xx", "requests"),
        "bytes_day_before": prev_day_bytes,
    }
    return with_label(with_day(daily.withColumns(metrics)), UTC_DAY)
