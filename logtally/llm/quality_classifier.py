"""Score document quality with gradient-boosted trees over statistical text features.

The features capture writing style rather than topic or language. The model is trained on a bounded
sample of the labeled documents. Scoring maps over all rows without a shuffle.
"""

from __future__ import annotations

import json
import operator
import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, pmod, xxhash64

from logtally.llm.boosting import BoostedTrees, BoostingSettings, fit_boosted_trees
from logtally.llm.tables import text_bytes, select_text_bytes
from logtally.llm.tasks import to_list_array, slice_batches
from logtally.storage import Folder

TRAINING_ROWS = 50_000
MODEL_FILE = "quality-model.json"

# Each class yields one feature: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&@^~=+_\\",
    "separators": b"|<>[]{}/",
}
FEATURE_NAMES = (
    *BYTE_CLASSES,
    "words",
    "bytes_per_word",
    "words_per_line",
    "distinct_words",
    "repeated_pairs",
    "doubled_words",
    "repeated_lines",
)

_BYTE_CLASS_MATRIX = np.array(
    [
        [byte in byte_class for byte_class in BYTE_CLASSES.values()]
        for byte in range(256)
    ]
)
_HASH_BUCKETS = 2**40


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    training_rows: int = TRAINING_ROWS,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Train a classifier for ``labels.quality`` (0 or 1) on at most ``training_rows`` documents.

    Labels are sampled by a hash of ``doc_id``, which also bounds the data broadcast and collected.
    Null IDs and labels are ignored, multiple labels for an ID are averaged, and duplicate documents
    count once. If there is no training data, every text scores 0.5.
    """
    sampled_labels = broadcast(_sample_labels(labels, training_rows))

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            features = to_list_array(_build_feature_matrix(batch["text"]), np.float64)
            yield batch.select(["doc_id", "target"]).append_column(
                "statistics", features
            )

    examples = (
        select_text_bytes(documents)
        .join(sampled_labels, "doc_id")
        .mapInArrow(
            extract_features, "doc_id long, target double, statistics array<double>"
        )
        .groupBy("doc_id", "target")
        .agg(F.max("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    flat_features = examples["statistics"].combine_chunks().flatten().to_numpy()
    targets = examples["target"].to_numpy()
    return fit_boosted_trees(
        flat_features.reshape(-1, len(FEATURE_NAMES)), targets, settings
    )


def save_quality_model(model: BoostedTrees, folder: Folder) -> None:
    """Save ``model`` so later batches are scored consistently. Never overwrites a saved model."""
    if (folder / MODEL_FILE).exists():
        raise FileExistsError(f"{folder.path} already holds a quality model")
    trees = {name: np.asarray(value).tolist() for name, value in vars(model).items()}
    folder.write_text(
        MODEL_FILE, json.dumps({"statistics": FEATURE_NAMES, "trees": trees})
    )


def load_quality_model(folder: Folder) -> BoostedTrees:
    """Load the model from ``folder``, raising if its features differ from ``FEATURE_NAMES``."""
    saved = json.loads(folder.read_text(MODEL_FILE))
    if tuple(saved["statistics"]) != FEATURE_NAMES:
        raise ValueError(f"the model in {folder.path} was fitted on other statistics")
    bias = saved["trees"].pop("bias")
    return BoostedTrees(
        bias, **{name: np.array(value) for name, value in saved["trees"].items()}
    )


def quality_score(model: BoostedTrees) -> Column:
    """Return a column with the probability that each row's full ``text`` is of good quality.

    The score depends only on the text, so identical texts score the same. Null is treated as empty.
    """

    @arrow_udf("double")
    def score(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            (pa.record_batch({"text": texts}) for texts in text_batches), "text"
        ):
            yield pa.array(model.probabilities(_build_feature_matrix(batch["text"])))

    return score(text_bytes())


def extract_text_features(text: bytes) -> list[float]:
    """Return the features of UTF-8 text in ``FEATURE_NAMES`` order. All are 0 for empty text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_CLASS_MATRIX
    )
    n_words = max(1, len(words))
    n_lines = max(1, len(lines))
    return [
        *(class_counts / max(1, len(text))),
        len(words),
        len(text) / n_words,
        len(words) / n_lines,
        len(set(words)) / n_words,
        (n_words - 1 - len(set(pairwise(words)))) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
    ]


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([extract_text_features(text) for text in texts.tolist()]).reshape(
        -1, len(FEATURE_NAMES)
    )


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    """Return ``doc_id`` and ``target`` for the ``sample_size`` labeled IDs with the lowest hash."""
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("quality").cast("double")
    ).dropna()
    targets = valid_labels.groupBy("doc_id").agg(avg("quality").alias("target"))
    id_hash = pmod(xxhash64("doc_id"), _HASH_BUCKETS)
    # Filter before the limit; otherwise every partition sends its own top-k rows to a single task.
    candidates = targets.filter(
        id_hash < 2 * sample_size / max(1, targets.count()) * _HASH_BUCKETS
    )
    return candidates.orderBy(id_hash, "doc_id").limit(sample_size)
