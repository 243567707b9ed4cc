"""Readers for the corpus tables, stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from logtally.sources.tables import spread, table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, partitioned so that expensive operations use every core."""
    return spread(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b""))


def select_text_bytes(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and binary ``text``; Python splits and hashes bytes faster than strings."""
    return documents.select(col("doc_id").cast("long"), text_bytes().alias("text"))
