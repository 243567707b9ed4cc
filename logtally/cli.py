"""Per-host statistics from web access logs."""

from __future__ import annotations

import inspect
import logging
import typing
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from logtally.catalog import Job, jobs
from logtally.functions.buckets import DAY_BOUNDARIES
from logtally.operators.avro import avro_schema
from logtally.plans.ingest import DelimitedLogLoader
from logtally.session import build_session
from logtally.sinks.day_table import DayTable
from logtally.sources.streams import (
    INPUT_FORMATS,
    as_avro_messages,
    live_messages,
    table_stream,
    topic_stream,
)
from logtally.statistic import BYTES, STATUS, Statistic
from logtally.storage import Folder
from logtally.streaming.consumers import AvroConsumer
from logtally.streaming.ingest import LogIngest, MessageArchive
from logtally.streaming.job import StreamJob
from logtally.streaming.settings import JobSettings
from logtally.streaming.statistics import StatisticsJob
from logtally.streaming.upkeep import AutoCompactingJob, compact_job

STATISTICS = {"status": STATUS, "bytes": BYTES}

# Job parameters of these types are exposed as CLI options. Others can only be passed from Python.
_OPTION_TYPES: dict[type, Callable[[str], object]] = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the command. Exit with an error message on invalid settings."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("logtally").setLevel(logging.INFO)
    try:
        options.command(options)
    except (ValueError, FileExistsError, FileNotFoundError, AnalysisException) as exc:
        parser.error(f"{type(exc).__name__}: {exc}")
    except KeyboardInterrupt:
        parser.exit(130, "stopped\n")


def _serve(options: Namespace) -> None:
    """Run a statistics job on a folder or topic of log messages."""
    settings = _build_job_settings(options)
    if options.upkeep_batches is None:
        job = StatisticsJob(_create_session(options), settings)
    else:
        job = AutoCompactingJob(
            _create_session(options), settings, options.upkeep_batches
        )
    _run_stream(job, options.drain)


def _consume(options: Namespace) -> None:
    """Maintain a serving table of current totals from a job folder, or Kafka if brokers are set."""
    spark = _create_session(options)
    if options.bootstrap_servers:
        kafka_args = (
            options.bootstrap_servers,
            options.input,
            dict(options.kafka_option),
        )
        messages_df = as_avro_messages(topic_stream(spark, *kafka_args))
    else:
        messages_df = table_stream(spark, options.input, "avro_messages")
    folder = Folder(spark, options.output)
    _run_stream(
        AvroConsumer(
            messages_df, folder, *_get_registered_statistics(options, STATISTICS)
        ),
        options.drain,
    )


def _list_superseded(options: Namespace) -> None:
    """List the superseded partitions of a day-partitioned table, which can be expired."""
    for path in DayTable.open(
        Folder(_create_session(options), options.table)
    ).superseded():
        print(path)


def _compact(options: Namespace) -> None:
    """Compact a statistics job's outputs into snapshots and list the paths that can be expired."""
    for path in compact_job(Folder(_create_session(options), options.folder)):
        print(path)


def _ingest(options: Namespace) -> None:
    """Append valid messages from a folder or topic to a typed event table."""
    spark = _create_session(options)
    _run_stream(
        LogIngest(_read_messages(spark, options), Folder(spark, options.output)),
        options.drain,
    )


def _archive(options: Namespace) -> None:
    """Archive raw messages from a folder or topic to a table for backfills."""
    spark = _create_session(options)
    _run_stream(
        MessageArchive(_read_messages(spark, options), Folder(spark, options.output)),
        options.drain,
    )


def _load(options: Namespace) -> None:
    """Load delimited log files into a typed event table, quarantining invalid records."""
    loader = DelimitedLogLoader(Folder(_create_session(options), options.output))
    loader.load(options.input, options.load_id)


def _print_schema(options: Namespace) -> None:
    """Print a statistic's Avro schema for the schema registry."""
    print(
        avro_schema(
            STATISTICS[options.statistic], options.record_name, options.namespace
        )
    )


def _run_job(options: Namespace) -> None:
    """Run a job or report over the stored tables."""
    job_kwargs = {
        name: getattr(options, name) for name in _get_option_converters(options.job)
    }
    result_df = options.job(_create_session(options), options.data_dir, **job_kwargs)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(truncate=False)


def _create_session(options: Namespace) -> SparkSession:
    return build_session("logtally", options.master)


def _read_messages(spark: SparkSession, options: Namespace) -> DataFrame:
    kafka_args = options.bootstrap_servers, dict(options.kafka_option)
    return live_messages(spark, options.input, options.input_format, *kafka_args)


def _run_stream(job: StreamJob, drain: bool) -> None:
    if drain:
        job.drain()
    else:
        job.run()


def _get_registered_statistics(
    options: Namespace, names: Collection[str]
) -> list[Statistic]:
    return [
        statistic.registered_as(getattr(options, f"{name}_schema_id"))
        for name, statistic in STATISTICS.items()
        if name in names
    ]


def _build_job_settings(options: Namespace) -> JobSettings:
    return JobSettings(
        application_name=options.name,
        input=options.input,
        output=options.output,
        statistics=_get_registered_statistics(options, options.statistics),
        input_format=options.input_format,
        bootstrap_servers=options.bootstrap_servers,
        kafka_options=dict(options.kafka_option),
        day_boundary=options.day_boundary,
        letter_flush_seconds=options.letter_flush_seconds,
        flush_seconds=options.flush_seconds,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="logtally", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default left to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command, arg_builders in (
        (
            "serve",
            _serve,
            (
                _add_path_args,
                _add_stream_args,
                _add_format_arg,
                _add_settings_args,
                _add_schema_id_args,
            ),
        ),
        ("consume", _consume, (_add_path_args, _add_stream_args, _add_schema_id_args)),
        ("compact", _compact, (_add_job_folder_arg,)),
        ("superseded", _list_superseded, (_add_table_arg,)),
        ("ingest", _ingest, (_add_path_args, _add_stream_args, _add_format_arg)),
        ("archive", _archive, (_add_path_args, _add_stream_args, _add_format_arg)),
        ("load", _load, (_add_path_args, _add_load_id_arg)),
        ("schema", _print_schema, (_add_record_args,)),
        ("run", _run_job, (_add_job_subparsers,)),
    ):
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_args in arg_builders:
            add_args(subparser)
    return parser


def _add_path_args(parser: ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help="where the logs come from")
    parser.add_argument(
        "--output", required=True, help="shared folder for tables and checkpoints"
    )


def _add_job_folder_arg(parser: ArgumentParser) -> None:
    parser.add_argument("folder", help="the job's own folder: OUTPUT/NAME")


def _add_table_arg(parser: ArgumentParser) -> None:
    parser.add_argument("table", help="the folder of a table that is laid out by day")


def _add_format_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input-format", choices=INPUT_FORMATS, default=JobSettings.input_format
    )


def _add_stream_args(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--bootstrap-servers",
        help="Kafka brokers, to which serve also sends its outputs",
    )
    add(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
    )
    add("--drain", action="store_true", help="stop when the input is used up")


def _add_load_id_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--load-id", type=int, required=True, help="repeating one has no effect"
    )


def _add_record_args(parser: ArgumentParser) -> None:
    parser.add_argument("statistic", choices=STATISTICS)
    parser.add_argument("--record-name", required=True)
    parser.add_argument("--namespace", required=True)


def _add_settings_args(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("--name", required=True, help="application name of 3 to 24 characters")
    add("--statistics", nargs="+", choices=STATISTICS, default=list(STATISTICS))
    add("--day-boundary", choices=DAY_BOUNDARIES, default=JobSettings.day_boundary)
    add("--letter-flush-seconds", type=int, default=JobSettings.letter_flush_seconds)
    add(
        "--flush-seconds",
        type=int,
        nargs=3,
        default=JobSettings.flush_seconds,
        help="5m, 1h, 1d",
    )
    add(
        "--upkeep-batches",
        type=int,
        help="keep a serving table, and tidy up after so many",
    )


def _add_schema_id_args(parser: ArgumentParser) -> None:
    for name, statistic in STATISTICS.items():
        parser.add_argument(
            f"--{name}-schema-id", type=int, default=statistic.schema_id
        )


def _add_job_subparsers(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the stored tables"
        )
        subparser.add_argument(
            "--result", help="new Parquet folder; by default the top is shown"
        )
        for param_name, convert in _get_option_converters(job).items():
            default = inspect.signature(job).parameters[param_name].default
            flag = f"--{param_name.replace('_', '-')}"
            subparser.add_argument(
                flag, type=convert, default=default, help="default: %(default)s"
            )


def _get_option_converters(job: Job) -> dict[str, Callable[[str], object]]:
    return {
        name: convert
        for name, type_hint in typing.get_type_hints(job).items()
        for option_type, convert in _OPTION_TYPES.items()
        if name != "data_dir" and type_hint in (option_type, option_type | None)
    }
