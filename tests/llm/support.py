"""Small test corpora and plain Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import cache
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from logtally.llm.tokenizer import resolve_tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"

# Synthetic edge cases for tokenization and word splitting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "   \n\t \r\n",
    "one",
    " leading and  double   spaces, trailing  ",
    "It's 2025... isn't it?! 'Tis $3.50,x.'s",
    "a<|endoftext|>b  <|startoftext|> <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße ǅ ﬁn ÉCOLE. é, Å",
    "J\u030c j\u030c e\u0301. \u0301 <\u0338 \u1100\u1161",
    "nul\x00 unit\x1fseparator\x0bvertical\x0cfeed\x85next\xa0space\u2028line\u3000wide",
    "▁mark▁▁ in text ▁",
    "日本語のテキスト。😀👩‍👩‍👧 \U0001e922 \U0010ffff",
    "x" * 5000,
    " " * 70 + "indented",
    "A long text. It goes on and on, sentence after sentence! " * 3000,
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "block component count digest document failed_rules first host ids key match measured n_words "
    "node path range rank row row_key rule salt score start stretch target total verdict weight"
).split()


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``, with extra columns to expose column name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_cols = (
        lit("extra").alias(name)
        for name in CLASHING_COLUMNS
        if name not in arrow_schema.names
    )
    return spark.createDataFrame(arrow_table).select("*", *extra_cols)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def make_edge_case_documents() -> list[tuple]:
    """Return the edge-case texts as rows, plus a duplicate row and duplicate, null and negative IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (4, "two"),
        (None, "no id"),
        (-5, "below zero"),
    ]


def sort_by_id(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1] or ""))


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate random sentences and lines. Texts from different seeds share no phrases."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeinorstu", k=rng.randint(3, 7))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    )


@cache
def library_tokenizer(name: str = WORD_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = WORD_TOKENIZER) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def split_words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def reference_shingles(text: str | None, size: int) -> set[tuple]:
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    words = split_words((text or "").translate(lowercase_table))
    return {
        tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))
    } - {()}


def reference_clusters(
    rows: Sequence[tuple], shingle_size: int, threshold: str
) -> list[tuple]:
    """Cluster rows by brute-force pairwise Jaccard similarity.

    Returns a tuple per row: document ID, shingle count, minimum ID in its cluster and cluster size.
    """
    shingle_sets = [reference_shingles(text, shingle_size) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a & b and len(a & b) >= Fraction(threshold) * len(a | b):
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    min_ids = [
        min({rows[member][0] for member in c} - {None}, default=None) for c in clusters
    ]
    return list(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            min_ids,
            map(len, clusters),
        )
    )
