"""Test the corpus queries and pipeline on stored tables."""

from __future__ import annotations

import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from logtally.llm import queries, sql
from logtally.llm.tables import read_corpus_table
from logtally.llm.tokenizer import resolve_tokenizer_path
from logtally.sources.tables import table_path
from tests.llm.support import (
    documents,
    reference_token_ids,
    library_tokenizer,
    generate_text,
    table,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(
        collect_sorted_rows(run_sql(sample_dir, "SELECT doc_id, text FROM documents"))
    )


@pytest.fixture(scope="module")
def ids(texts):
    return {doc_id: reference_token_ids(text) for doc_id, text in texts.items()}


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, sql.URL_VERDICTS_SQL),
        (queries.near_duplicate_classes, sql.NEAR_DUPLICATE_CLASSES_SQL),
        (queries.rule_verdicts, sql.RULE_VERDICTS_SQL),
        (queries.nearest_embeddings, sql.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    result = query(spark, sample_dir).toArrow()
    expected = run_sql(sample_dir, statement)
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert_same_rows(result, expected)


def test_token_counts(spark, sample_dir, texts):
    model = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.COUNTING_MODEL)
    )
    counts = [
        (doc_id, len(text.encode()), len(model.encode(text)))
        for doc_id, text in texts.items()
    ]
    expected = [(*row, row[2] > 4096) for row in counts]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)


def test_bpe_round_trip(spark, sample_dir, ids):
    expected = []
    for doc_id, tokens in ids.items():
        hash_inputs = " ".join(map(str, tokens)), library_tokenizer().decode(
            tokens, False
        )
        expected.append(
            (
                doc_id,
                len(tokens),
                *(sha256(s.encode()).hexdigest() for s in hash_inputs),
            )
        )
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected)


def test_quality_scores_on_held_out_labels(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    rows = queries.quality_scores(spark, sample_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) > 0.95
    )


def test_packed_pieces_cover_every_token_with_little_padding(spark, sample_dir, ids):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces):
        tokens = [*ids[piece.doc_id], 1]
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(tokens),
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        assert piece.ids_crc32 == checksum(
            tokens[piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(tokens) + 1 for doc_id, tokens in ids.items()}
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.985 * 2048 * len(sequence_lengths)


def test_stored_token_records(spark, sample_dir, ids):
    starts = np.cumsum([0, *(len(tokens) + 1 for tokens in ids.values())]).tolist()
    expected = [
        (doc_id, start, len(tokens) + 1, checksum([*tokens, 2]))
        for start, (doc_id, tokens) in zip(starts, ids.items())
    ]
    assert_same_rows(queries.stored_token_records(spark, sample_dir), expected)


def write_corpus(spark, directory, rows, labels) -> str:
    documents(spark, rows).write.parquet(table_path(directory, "documents"))
    table(spark, labels, "doc_id long, quality int").write.parquet(
        table_path(directory, "labels")
    )
    return str(directory)


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 20 + 5 * n)) for n in range(60)]
    clean_rows += [(None, generate_text(70)), (71, generate_text(71, 30_000))]
    # Synthetic low-quality documents that only the classifier trained on the labels rejects.
    low_quality_rows = [
        (n, generate_text(n).replace(" ", "!! ")) for n in range(100, 160)
    ]
    duplicate_rows = [
        clean_rows[30],
        (200, clean_rows[31][1]),
        (201, clean_rows[32][1] + "and more"),
    ]
    labels = [(n, 1) for n in range(50)] + [(n, 0) for n in range(100, 150)]
    rows = [*clean_rows, *low_quality_rows, *duplicate_rows, (300, None), (301, "")]
    data_dir = write_corpus(spark, tmp_path, rows, labels)
    packed_lengths_df = (
        corpus_pipeline.run(spark, data_dir).groupBy("doc_id").agg(F.sum("length"))
    )
    rows_meeting_min_length = clean_rows[6:]
    assert_same_rows(
        packed_lengths_df,
        [
            (n, len(reference_token_ids(text)) + 1)
            for n, text in rows_meeting_min_length
        ],
    )


def test_classifier_stage_filters_unlabeled_documents(spark, tmp_path):
    # Even document IDs have synthetic low-quality text.
    rows = [
        (n, generate_text(n) if n % 2 else generate_text(n).replace(" ", "!! "))
        for n in range(104)
    ]
    data_dir = write_corpus(
        spark, tmp_path, rows[:100], [(n, n % 2) for n in range(100)]
    )
    filtered_df = corpus_pipeline.filter_by_classifier(
        spark, documents(spark, rows[100:]), data_dir
    )
    assert_same_rows(filtered_df.select("doc_id"), [(101,), (103,)])


def test_pipeline_on_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
