"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the previous stage's output. The filters run first because they need no shuffle
and reduce the input to the join and the tokenizer. They preserve all input columns, including any
extra ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.llm.jaccard import drop_near_duplicates
from logtally.llm.quality_classifier import quality_score
from logtally.llm.quality_rules import STANDARD, filter_by_policy
from logtally.llm.queries import (
    MIN_QUALITY_SCORE,
    trained_quality_model,
    training_pieces,
)
from logtally.llm.shingles import Similarity
from logtally.llm.tables import read_documents
from logtally.storage import materialize, release


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``.

    ``docs`` does not need labels. Null text is scored as an empty string, and duplicate rows are
    kept or dropped together. If ``sf_dir`` has no labelled documents, all rows are kept.
    """
    return docs.filter(
        quality_score(trained_quality_model(spark, sf_dir)) >= MIN_QUALITY_SCORE
    )


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the standard quality rules, which reject null and empty text."""
    return filter_by_policy(docs, STANDARD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates and near duplicates, keeping one row per group by lowest ID."""
    return drop_near_duplicates(docs, Similarity(words=5, threshold=0.8))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return the packed training sequence segments; null IDs sort first."""
    return training_pieces(docs)


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("near_duplicates", deduplicate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result.

    Each stage's output is materialized as Parquet in the cluster's shared storage and read back.
    """
    docs = read_documents(spark, sf_dir)
    materialized_dfs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*materialized_dfs)
        materialized_dfs = [docs]
    return docs
