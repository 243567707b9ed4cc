"""Record schemas, keys and topics of the two published statistics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit

from logtally.functions.buckets import Grain

# In tables shared by both statistics, a record consists of these keys and a ``total``. Byte records
# have a null ``httpcode``.
RECORD_KEYS = ("stat_date", "hostname", "httpcode")
RECORD_SCHEMA = "stat_date string, hostname string, httpcode int, total long"


@dataclass(frozen=True)
class Statistic:
    """The sum of ``measure`` grouped by time bucket and ``dimensions``.

    ``schema_id`` is the id of its Avro schema in the schema registry.
    """

    name: str
    dimensions: tuple[str, ...]
    measure: str
    schema_id: int

    def __post_init__(self) -> None:
        if not 0 <= self.schema_id < 2**31:
            raise ValueError(
                f"a schema id is a non-negative 32-bit number, not {self.schema_id}"
            )

    def topic(self, grain: Grain) -> str:
        """Return the output topic name for this statistic at ``grain``."""
        return f"T_JOB_{grain.name.upper()}_{self.name}"

    def httpcode(self) -> Column:
        """Return the ``httpcode`` column, or null if it is not a dimension of this statistic."""
        value = (
            col("httpcode") if "httpcode" in self.dimensions else lit(None).cast("int")
        )
        return value.alias("httpcode")

    def registered_as(self, schema_id: int) -> Statistic:
        """Return a copy of this statistic with the given schema id."""
        return replace(self, schema_id=schema_id)


STATUS = Statistic("HTTPCODE", ("hostname", "httpcode"), "count", schema_id=1)
BYTES = Statistic("BYTES", ("hostname",), "bytes", schema_id=2)


def dead_letter_topic(statistics: Sequence[Statistic]) -> str:
    """Return the dead-letter topic name for a job that computes ``statistics``."""
    return "_".join([*(statistic.name for statistic in statistics), "VALIDATOR_FAILED"])


def record_key(label: Column | str = "stat_date") -> Column:
    """Build the message key: bucket label, host and status (if any) joined by ``_``, unescaped."""
    return concat_ws("_", label, "hostname", col("httpcode").cast("string"))
