"""Streaming jobs that aggregate JSON access logs into request counts and byte totals.

::

    messages -+-> rejected messages -> dead letters
              +-> valid events -> running totals -> 5m, 1h and 1d outputs

Each branch is a separate query on the source, so a flush never rereads the job's earlier output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_seconds

from logtally.functions.columns import union_all
from logtally.operators.validation import valid_events
from logtally.sinks.kafka import KafkaPublisher
from logtally.sources.streams import live_messages
from logtally.sources.tables import table_path
from logtally.statistic import BYTES, STATUS, Statistic, dead_letter_topic
from logtally.storage import Folder, output_folder
from logtally.streaming.ingest import DeadLetterSink
from logtally.streaming.job import StreamingStage
from logtally.streaming.settings import JobSettings
from logtally.streaming.totals import RunningTotalsJob

_STATE_SIGNATURE_FILE = "_meaning.txt"


class StatisticsJob(RunningTotalsJob):
    """End-to-end job configured by ``settings``. All statistics share one read and validation pass.

    ``recovered`` is an optional extra stream of typed events, such as repaired dead letters.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: JobSettings,
        recovered: DataFrame | None = None,
    ) -> None:
        folder = Folder(spark, settings.output) / settings.application_name
        _ensure_compatible_settings(folder, settings)
        servers = settings.bootstrap_servers
        options = settings.kafka_options
        publisher = KafkaPublisher(servers, options) if servers else None
        messages = live_messages(
            spark, settings.input, settings.input_format, servers, options
        )
        events = valid_events(messages).select(
            "second", "hostname", "httpcode", "bytes"
        )
        if recovered is not None:
            recovered_events = recovered.withColumn(
                "second", unix_seconds("event_time")
            )
            events = events.union(recovered_events.select(*events.columns))
        events = events.withColumn(STATUS.measure, lit(1).cast("long"))
        flush_intervals = settings.grain_flush_seconds
        super().__init__(
            events, folder, settings.statistics, flush_intervals, publisher
        )
        topic = dead_letter_topic(settings.statistics)
        flush_seconds = settings.letter_flush_seconds
        self._rejects = DeadLetterSink(
            messages, folder, topic, flush_seconds, publisher
        )
        self.dead_letters = self._rejects.letters

    def stages(self) -> Sequence[StreamingStage]:
        return [*super().stages(), *self._rejects.stages()]


def status_stream_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the log stream into request counts per host and status at every published grain."""
    return _get_keyed_totals(
        _run_to_completion("status-counts", spark, data_dir, output, STATUS), STATUS
    )


def bytes_stream_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the log stream into bytes served per host at every published grain."""
    return _get_keyed_totals(
        _run_to_completion("byte-totals", spark, data_dir, output, BYTES), BYTES
    )


def combined_stream_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute both statistics in one job and merge its six outputs by grain, window and host."""
    job = _run_to_completion("traffic", spark, data_dir, output, STATUS, BYTES)
    published_totals = union_all(
        job.totals(statistic).withColumnRenamed("total", statistic.measure)
        for statistic in job.statistics
    )
    return published_totals.groupBy("grain", "stat_date", "hostname").agg(
        F.sum("count").alias("requests"),
        count("httpcode").alias("status_codes"),
        F.sum("bytes").alias("bytes"),
    )


def status_upsert_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the status job and return the latest message for each topic and key."""
    return _get_latest_messages(
        _run_to_completion("status-messages", spark, data_dir, output, STATUS)
    )


def bytes_upsert_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the bytes job and return the latest message for each topic and key."""
    return _get_latest_messages(
        _run_to_completion("byte-messages", spark, data_dir, output, BYTES)
    )


def _ensure_compatible_settings(folder: Folder, settings: JobSettings) -> None:
    """Refuse to add to totals that were begun for other statistics or other days."""
    names = " and ".join(statistic.name for statistic in settings.statistics)
    signature = f"{names} with {settings.day_boundary} days"
    if not (folder / _STATE_SIGNATURE_FILE).exists():
        folder.write_text(_STATE_SIGNATURE_FILE, signature)
    elif (stored_signature := folder.read_text(_STATE_SIGNATURE_FILE)) != signature:
        raise ValueError(
            f"{folder.path} holds {stored_signature}, and cannot go on as {signature}"
        )


def _run_to_completion(
    app_name: str,
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    *statistics: Statistic,
) -> StatisticsJob:
    settings = JobSettings(
        application_name=app_name,
        input=table_path(data_dir, "log_messages"),
        output=output_folder(spark, output, "statistics").path,
        statistics=statistics,
    )
    return StatisticsJob(spark, settings).drain()


def _get_keyed_totals(job: StatisticsJob, statistic: Statistic) -> DataFrame:
    return job.totals(statistic).select(
        "grain",
        "stat_date",
        *statistic.dimensions,
        col("total").alias(statistic.measure),
        col("msg_key").alias("record_key"),
    )


def _get_latest_messages(job: StatisticsJob) -> DataFrame:
    return union_all(
        table.current().select(
            lit(topic).alias("topic"), "msg_key", F.hex("payload").alias("payload_hex")
        )
        for topic, table in job.outputs.items()
    )
