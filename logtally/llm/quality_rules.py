"""Rule-based quality filtering: compute document metrics once and reuse them across policies.

The rule results hold each document's metrics and a bitmask of the rules it fails. Policies are
masks over those bits, so a new policy or an ablation reads only this narrow table, not the texts.
All metrics use built-in expressions and require no shuffle.

Words are delimited by ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    create_map,
    explode,
    expr,
    flatten,
    get,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from logtally.functions.columns import alias_columns, evaluate_once, sum_if

# Failure condition for each rule. A rule's bit is its position here, so add new rules at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_many_symbols": "100 * n_symbols > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "mostly_capitals": "100 * n_capitals > 50 * word_chars",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "some_symbols": "100 * n_symbols > 10 * n_words",
    "some_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "too_many_words": "n_words > 100000",
}

_PHRASE_WORDS = 3
_POSITION_BITS = 32


@dataclass(frozen=True)
class Policy:
    """A versioned set of rejection rules. Changing a published policy requires a new version."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - set(RULES):
            raise ValueError(f"unknown rules: {sorted(unknown)}")

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return sum(1 << bit for bit, rule in enumerate(RULES) if rule in self.rules)

    def rejects(self) -> Column:
        """Return a predicate that is true when ``failed_rules`` includes a rule in this policy."""
        return col("failed_rules").bitwiseAND(self.mask) != 0


BASE = Policy("base-1", ("too_few_words", "repeated_phrases"))
STANDARD = Policy(
    "standard-1",
    (
        *BASE.rules,
        "too_many_symbols",
        "repeated_lines",
        "odd_word_length",
        "mostly_capitals",
        "few_letters",
    ),
)
STRICT = Policy(
    "strict-1",
    (*STANDARD.rules, "some_symbols", "some_repeated_lines", "too_many_words"),
)


def evaluate_rules(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, metrics over the full ``text``, and the ``failed_rules`` bitmask.

    - ``n_words`` and ``word_chars`` (total code points in those words);
    - ``n_symbols`` (characters in ``#*$%&|<>``), ``n_letters`` and ``n_capitals``;
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line);
    - ``n_repeat_words``: words within a three-word phrase that occurs at least twice.

    Null or empty text gets 0 for every metric and fails ``too_few_words``. Duplicate rows and rows
    with null ids are preserved.
    """
    return _with_rule_results(documents, col("doc_id"))


def filter_by_policy(documents: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows that pass ``policy``, with all columns unchanged."""
    rule_results = _with_rule_results(documents, struct("*").alias("document"))
    return rule_results.filter(~policy.rejects()).select("document.*")


def compare_policies(rule_results: DataFrame, policies: Sequence[Policy]) -> DataFrame:
    """Return ``kept_documents`` and ``kept_words`` per ``policy``. Empty input yields no rows."""
    totals = _aggregate_by_mask(
        rule_results, "policy", {policy.version: policy.mask for policy in policies}
    )
    passes = col("failed_rules").bitwiseAND(col("mask")) == 0
    return totals.groupBy("policy").agg(
        sum_if(passes, "documents").alias("kept_documents"),
        sum_if(passes, "words").alias("kept_words"),
    )


def ablate_rules(rule_results: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Count ``failed_documents`` per ``rule``, and the documents and words regained without it."""
    totals = _aggregate_by_mask(
        rule_results,
        "rule",
        {rule: Policy(rule, (rule,)).mask for rule in policy.rules},
    )
    fails_rule = col("failed_rules").bitwiseAND(col("mask")) != 0
    fails_only_this_rule = col("failed_rules").bitwiseAND(policy.mask) == col("mask")
    return totals.groupBy("rule").agg(
        sum_if(fails_rule, "documents").alias("failed_documents"),
        sum_if(fails_only_this_rule, "documents").alias("regained_documents"),
        sum_if(fails_only_this_rule, "words").alias("regained_words"),
    )


def _aggregate_by_mask(
    rule_results: DataFrame, label_column: str, masks: dict[str, int]
) -> DataFrame:
    """Aggregate totals by ``failed_rules`` and replicate them for each named ``mask``."""
    totals = rule_results.groupBy("failed_rules").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    mask_map = create_map(*(lit(item) for pair in masks.items() for item in pair))
    return totals.select(
        "*", explode(mask_map.cast("map<string, long>")).alias(label_column, "mask")
    )


def _with_rule_results(documents: DataFrame, passthrough: Column) -> DataFrame:
    text = coalesce(col("text").cast("string"), lit(""))
    words = regexp_extract_all(text, lit(r"\S+"), 0)
    metrics = evaluate_once(
        _let(words, lambda words: _text_metrics(text, words))
    ).alias("measured")
    failure_bits = (
        expr(condition).cast("long") * (1 << bit)
        for bit, condition in enumerate(RULES.values())
    )
    with_metrics = documents.select(passthrough, metrics)
    return with_metrics.select(with_metrics.columns[0], "measured.*").withColumn(
        "failed_rules", sum(failure_bits)
    )


def _text_metrics(text: Column, words: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    word_chars = length(array_join(words, ""))
    counts = {
        "n_words": size(words),
        "word_chars": word_chars,
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": _let(
            lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": when(
            size(words) > _PHRASE_WORDS, _count_repeated_words(words)
        ).otherwise(0),
        "n_lines": size(lines),
        "n_letters": word_chars - regexp_count(text, lit(r"[^\p{L}\p{M}\s]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    return struct(
        *alias_columns({name: count.cast("long") for name, count in counts.items()})
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words that belong to a repeated phrase.

    Sorting integers is much cheaper than sorting strings, so phrases are first sorted by a hash
    with their position packed into the low bits. Only hash matches are then compared as strings.
    """

    def get_phrase(position: Column) -> list[Column]:
        return [get(words, position + offset) for offset in range(_PHRASE_WORDS)]

    def to_hash_entry(position: Column) -> Column:
        return shiftleft(xxhash64(*get_phrase(position)), _POSITION_BITS) + position

    def to_text_entry(position: Column) -> Column:
        return struct(
            concat_ws(" ", *get_phrase(position)).alias("phrase"),
            position.alias("place"),
        )

    positions = sequence(lit(0), size(words) - _PHRASE_WORDS)
    hash_matches = _filter_duplicate_entries(
        transform(positions, to_hash_entry),
        lambda entry: shiftright(entry, _POSITION_BITS),
    )
    candidates = transform(
        hash_matches, lambda entry: pmod(entry, 2**_POSITION_BITS).cast("int")
    )
    duplicates = _filter_duplicate_entries(
        transform(candidates, to_text_entry), lambda entry: entry["phrase"]
    )
    spans = transform(
        duplicates["place"], lambda start: sequence(start, start + _PHRASE_WORDS - 1)
    )
    return size(array_distinct(flatten(spans)))


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose ``key`` occurs more than once. Entries must sort in key order."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(get(sorted_entries, i - 1)), key(get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return _let(sort_array(entries), find_adjacent_duplicates)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), body)[0]
