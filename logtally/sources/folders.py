"""Helpers for reading folders of files with an explicit schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Cap the micro-batch size during a backlog, which also limits the work lost to a failure.
BATCH_BYTES_PER_CORE = 256 * 2**20
BATCH_RECORDS_PER_CORE = 1_000_000

# By default Spark skips a file that is a week older than the newest, such as a restored log.
_UNLIMITED_FILE_AGE_DAYS = 36_500


def folder_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    split_backlog: bool = True,
    remembered_days: int = _UNLIMITED_FILE_AGE_DAYS,
) -> DataFrame:
    """Stream existing and new files under ``path`` recursively, oldest first.

    If ``split_backlog`` is false, each micro-batch reads all pending files. Files more than
    ``remembered_days`` older than the newest file read are treated as already processed, and their
    names are evicted from memory.
    """
    options = {"recursiveFileLookup": "true", "maxFileAge": f"{remembered_days}d"}
    reader = spark.readStream.format(file_format).schema(schema).options(**options)
    if split_backlog:
        max_batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.load(path)


def check_columns(spark: SparkSession, path: str, schema: str, **options: bool) -> None:
    """Raise ``ValueError`` if the Parquet files at ``path``, if any, lack a ``schema`` column."""
    try:
        actual_columns = {
            column.lower() for column in spark.read.parquet(path, **options).columns
        }
    except AnalysisException as exc:
        if exc.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    if missing_columns := set(StructType.fromDDL(schema).names) - actual_columns:
        raise ValueError(
            f"{path} lacks the columns {', '.join(sorted(missing_columns))}"
        )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema).fields
    nulls = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in fields
    )
    return spark.range(1).selectExpr(*nulls).limit(0)
