"""Queries that run the corpus operators on the stored tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    floor,
    sha2,
    size,
    transform,
    when,
)

from logtally.functions.columns import nested_literal
from logtally.llm.boosting import BoostedTrees
from logtally.llm.bpe import encode_and_decode
from logtally.llm.chat import (
    compute_conversation_digests,
    format_conversations,
    build_turn_template,
)
from logtally.llm.jaccard import similarity_classes
from logtally.llm.packing import PackingCosts, pack_documents
from logtally.llm.quality_classifier import fit_quality_model, quality_score
from logtally.llm.quality_rules import BASE, STANDARD, evaluate_rules
from logtally.llm.records import read_token_records, write_token_records
from logtally.llm.search import nearest_by_inner_product
from logtally.llm.shingles import Similarity
from logtally.llm.tables import read_corpus_table, read_documents
from logtally.llm.token_counts import count_tokens
from logtally.llm.tokenizer import resolve_tokenizer_path
from logtally.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from logtally.storage import materialize, output_folder

URL_RULES = [
    {"host": "com", "path": "/", "verdict": ALLOW},
    {"host": "example.com", "path": "/en/", "verdict": BLOCK},
    {"host": "www.example.com", "path": "/en/", "verdict": ALLOW},
    {"host": "net", "path": "/es/", "verdict": BLOCK},
    {"host": "net", "path": "/fr/", "verdict": BLOCK},
]
COUNTING_MODEL = "piece_bpe_32k.model"
TRAINING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 2048
PACKED_END_ID = 1
STORED_END_ID = 2
MIN_QUALITY_SCORE = 0.3
FOLDS = 5
QUANTISATION_STEPS = 256
QUERY_SPACING = 50
NEIGHBOURS = 5


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    rules = nested_literal(
        URL_RULES, "array<struct<host: string, path: string, verdict: string>>"
    )
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), spark.tvf.inline(rules)
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    model_path = resolve_tokenizer_path(COUNTING_MODEL, tokenizer_dir)
    counts = count_tokens(read_documents(spark, data_dir), model_path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a 0.9 Jaccard threshold."""
    return similarity_classes(
        read_documents(spark, data_dir), Similarity(words=3, threshold=0.9)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests for comparing tokenizers."""
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    return encode_and_decode(read_documents(spark, data_dir), tokenizer_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_documents(spark, data_dir)
    score = quality_score(trained_quality_model(spark, data_dir))
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def trained_quality_model(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Train a quality model on the stored labels, holding out one fifth for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return fit_quality_model(
        read_documents(spark, data_dir), labels.filter(~_is_held_out())
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the quality rule results and apply the base and standard policies."""
    rule_results = materialize(evaluate_rules(read_documents(spark, data_dir)))
    return rule_results.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        BASE.rejects().alias("base_failed"),
        (~STANDARD.rejects()).alias("kept"),
        "failed_rules",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return training_pieces(documents, tokenizer_dir).drop("ids")


def training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``documents`` into training sequences and return chunks with token ids and checksums."""
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    chunks = pack_documents(
        documents, tokenizer_path, PACKED_END_ID, PackingCosts(SEQUENCE_TOKENS)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def stored_token_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token records, read them back, and return a summary per record."""
    folder = output_folder(spark, output, "token-records")
    documents = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    write_token_records(documents, folder, tokenizer_path, STORED_END_ID)
    return read_token_records(folder).withColumn("ids_crc32", crc32("ids")).drop("ids")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact nearest neighbours for every 50th embedding, as ground truth for ANN indexes."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", _quantise).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % QUERY_SPACING == 0)
    return nearest_by_inner_product(queries, vectors, NEIGHBOURS)


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the formatted text back, and return digests of the result."""
    return compute_conversation_digests(
        format_conversations(turns, build_turn_template())
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def _quantise(component: Column) -> Column:
    # Spark's floor returns a 64-bit integer. Larger values are already integral or are non-finite.
    scaled = component.cast("double") * QUANTISATION_STEPS
    return when(F.abs(scaled) < 2.0**53, floor(scaled).cast("double")).otherwise(scaled)
