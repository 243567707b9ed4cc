"""Validated configuration for a statistics job."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from logtally.functions.buckets import DAY_BOUNDARIES, FIVE_MINUTES, ONE_HOUR, Grain
from logtally.operators.avro import check_schema_ids
from logtally.sources.streams import INPUT_FORMATS
from logtally.statistic import BYTES, STATUS, Statistic
from logtally.streaming.ingest import DEAD_LETTER_FLUSH_SECONDS
from logtally.streaming.totals import GRAIN_FLUSH_SECONDS

_APPLICATION_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]{2,23}")


@dataclass(frozen=True)
class JobSettings:
    """Source, aggregation and sink settings for a statistics job, validated on construction.

    Attributes:
        application_name: Name used for the job's queries and its subdirectory of ``output``.
        input: Directory or Kafka topic to read log messages from.
        output: Shared root directory for tables and checkpoints.
        statistics: Statistics to compute, with their schema IDs.
        input_format: ``parquet`` for message tables, ``json`` for JSON Lines, or ``kafka``.
        bootstrap_servers: Kafka brokers. If set, all outputs are also published to Kafka topics.
        kafka_options: Extra options for Spark's Kafka reader and writer, such as credentials.
        day_boundary: Whether days start at midnight in ``utc`` or the labels' ``local`` time zone.
        letter_flush_seconds: Flush interval for dead letters.
        flush_seconds: Flush intervals for changed five-minute, hourly and daily totals.
    """

    application_name: str
    input: str
    output: str
    statistics: Sequence[Statistic] = (STATUS, BYTES)
    input_format: str = "parquet"
    bootstrap_servers: str | None = None
    kafka_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    day_boundary: str = "utc"
    letter_flush_seconds: int = DEAD_LETTER_FLUSH_SECONDS
    flush_seconds: Sequence[int] = tuple(GRAIN_FLUSH_SECONDS.values())

    def __post_init__(self) -> None:
        names = {statistic.name for statistic in self.statistics}
        rules = {
            "application_name is 3 to 24 letters, digits, dots, dashes or underscores": (
                _APPLICATION_NAME.fullmatch(self.application_name)
            ),
            "input is required": self.input.strip(),
            "output is required": self.output.strip(),
            "statistics are one or more different ones": 0
            < len(names)
            == len(self.statistics),
            f"input_format is one of {INPUT_FORMATS}": self.input_format
            in INPUT_FORMATS,
            "a topic needs bootstrap_servers": (
                self.input_format != "kafka" or self.bootstrap_servers
            ),
            f"day_boundary is one of {tuple(DAY_BOUNDARIES)}": self.day_boundary
            in DAY_BOUNDARIES,
            "flush_seconds has one interval per grain": (
                len(self.flush_seconds) == len(GRAIN_FLUSH_SECONDS)
            ),
            "intervals are at least a second": (
                min([self.letter_flush_seconds, *self.flush_seconds]) >= 1
            ),
        }
        failed_rules = [rule for rule, passed in rules.items() if not passed]
        if failed_rules:
            raise ValueError(f"bad settings: {'; '.join(failed_rules)}")
        check_schema_ids(*self.statistics)

    @property
    def grain_flush_seconds(self) -> dict[Grain, int]:
        """Flush interval in seconds for each published grain."""
        grains = (FIVE_MINUTES, ONE_HOUR, DAY_BOUNDARIES[self.day_boundary])
        return dict(zip(grains, self.flush_seconds))
