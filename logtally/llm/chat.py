"""Format conversations for training with a compiled chat template, and parse the output."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    isnull,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import from_arrow_schema

from logtally.functions.columns import floor_div, union_all
from logtally.llm.tasks import batch_rows, iter_rows
from logtally.llm.templates import ChatTemplate, RenderBuffer, Turn, unescape
from logtally.storage import materialize

TURNS_PER_PART = 256
CHARS_PER_PART = 2**20

TURN_CONTROL_TOKENS = ("<turn>", "<text>", "</turn>")
TURN_TEMPLATE_SOURCE = (
    "{% for message in messages %}"
    "<turn>{{ escape(message.role) }}<text>"
    "{% if message.role == learner %}"
    "{% generation %}{{ escape(message.text) }}{% endgeneration %}"
    "{% else %}{{ escape(message.text) }}{% endif %}"
    "</turn>\n"
    "{% endfor %}"
    "{% if add_generation_prompt %}<turn>{{ escape(learner) }}<text>{% endif %}"
)

_TURN_PATTERN = re.compile("<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)
_PART_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_PART_OR_DIGEST_SCHEMA = pa.unify_schemas([_PART_SCHEMA, _DIGEST_SCHEMA])


def build_turn_template(
    learner: str = "assistant", add_generation_prompt: bool = False
) -> ChatTemplate:
    """Build a ``<turn>role<text>text</turn>`` template with loss on the ``learner`` role's text."""
    return ChatTemplate(
        TURN_TEMPLATE_SOURCE,
        TURN_CONTROL_TOKENS,
        learner=learner,
        add_generation_prompt=add_generation_prompt,
    )


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse text in the ``build_turn_template`` format into (role, text) pairs."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(text)
    ]


def format_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``text`` and ``loss_spans`` (code point offsets). Most conversations
    produce one row with ``is_whole`` set. Long ones are split across tasks into parts of at most
    ``turns_per_part`` turn numbers and roughly ``CHARS_PER_PART`` characters, which should be
    concatenated in ``first_turn`` order.

    Rows are ordered by ``turn`` (nulls last), then role and text; duplicates are preserved. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    """
    turn_rows = turns.select(
        col("conv_id").cast("long"),
        floor_div(col("turn").cast("long"), turns_per_part).alias("stretch"),
        "turn",
        *(
            coalesce(make_valid_utf8(name), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    conversation_window = Window.partitionBy("conv_id")
    cumulative_window = conversation_window.orderBy(asc_nulls_last("stretch"))
    headers = turn_rows.groupBy("conv_id", "stretch").agg(
        (F.sum(count("*")).over(cumulative_window) - count("*")).alias("start"),
        F.sum(count("*")).over(cumulative_window).alias("stop"),
        F.sum(count("*")).over(conversation_window).alias("total"),
        lit("").alias("text"),
    )
    sort_keys = (
        "conv_id",
        "stretch",
        isnull("total"),
        asc_nulls_last("turn"),
        "role",
        "text",
    )
    partitioned = union_all([headers, turn_rows]).repartition("conv_id", "stretch")

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_rows = iter_rows(batches, "text")
        parts = (
            part
            for header in sorted_rows
            for part in _render_parts(template, header, sorted_rows)
        )
        return batch_rows(parts, _PART_SCHEMA, "text")

    return partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        render, from_arrow_schema(_PART_SCHEMA)
    )


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute checksums to validate text in the ``build_turn_template`` format against its source.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over each newline-terminated role and
    text; ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans; and
    ``formatted_chars``. The input is scanned once. Only multi-part conversations have their text
    materialized and shuffled, and their parts are hashed incrementally.
    """

    def digest_single_part(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = map(_digest_if_complete, iter_rows(batches, "text"))
        return batch_rows(rows, _PART_OR_DIGEST_SCHEMA, "text")

    def digest_multipart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(iter_rows(batches, "text"), itemgetter("conv_id"))
        return batch_rows(
            (_compute_digest(*group) for group in conversations),
            _DIGEST_SCHEMA,
            "turns_sha256",
        )

    parts = formatted_df.select(_PART_SCHEMA.names)
    parts_or_digests = materialize(
        parts.mapInArrow(digest_single_part, from_arrow_schema(_PART_OR_DIGEST_SCHEMA))
    )
    multipart_digests = (
        parts_or_digests.where(~col("is_whole"))
        .select(_PART_SCHEMA.names)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .mapInArrow(digest_multipart, from_arrow_schema(_DIGEST_SCHEMA))
    )
    return union_all(
        [
            parts_or_digests.where("is_whole").select(_DIGEST_SCHEMA.names),
            multipart_digests,
        ]
    )


def _render_parts(
    template: ChatTemplate, header: dict, rows: Iterator[dict]
) -> Iterator[dict]:
    """Consume the turns described by ``header`` from ``rows`` and yield the rendered parts."""
    buffer = RenderBuffer()
    first_turn = header["start"]
    for index, row in zip(range(header["start"], header["stop"]), rows):
        turn = Turn(
            row["role"], row["text"], index, index == 0, index + 1 == header["total"]
        )
        if turn.first:
            template.opening(None, buffer)
        template.turn(turn, buffer)
        if turn.last:
            template.closing(None, buffer)
        if index + 1 == header["stop"] or buffer.length >= CHARS_PER_PART:
            yield {
                "conv_id": header["conv_id"],
                "first_turn": first_turn,
                "is_whole": first_turn == 0 and turn.last,
                "text": "".join(buffer.chunks),
                "loss_spans": buffer.spans,
            }
            buffer, first_turn = RenderBuffer(), index + 1


def _digest_if_complete(part: dict) -> dict:
    if not part["is_whole"]:
        return part
    return _compute_digest(part["conv_id"], [part]) | {"is_whole": True, "text": ""}


def _compute_digest(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, content in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGEST_SCHEMA.names, values))
