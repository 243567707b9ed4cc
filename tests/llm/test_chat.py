"""Tests for the chat template language and lossless round trips of formatted conversations.

All conversations are synthetic test data.
"""

from __future__ import annotations

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from logtally.llm.chat import (
    TURN_CONTROL_TOKENS,
    compute_conversation_digests,
    format_conversations,
    parse_turns,
    build_turn_template,
)
from logtally.llm.templates import (
    ChatTemplate,
    Constant,
    Field,
    RenderBuffer,
    Turn,
    unescape,
)
from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support import assert_same_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TOKEN_TEXTS = st.lists(
    st.sampled_from([*TURN_CONTROL_TOKENS, *"\\<\n/", "turn>", "\\1"])
).map("".join)


def wrap_in_message_loop(body: str) -> str:
    return "{% for message in messages %}" + body + "{% endfor %}"


@given(role=CONTROL_TOKEN_TEXTS, text=CONTROL_TOKEN_TEXTS)
def test_role_and_text_cannot_inject_control_tokens(role, text):
    buffer = RenderBuffer()
    template = build_turn_template(learner=role)
    template.turn(Turn(role, text, 0, True, True), buffer)
    formatted = "".join(buffer.chunks)
    assert [formatted.count(token) for token in TURN_CONTROL_TOKENS] == [1, 1, 1]
    assert parse_turns(formatted) == [(role, text)]
    assert [unescape(formatted[start:end]) for start, end in buffer.spans] == [text]


def test_folds_constants_and_eliminates_dead_branches():
    source = "{{ upper(mark) + '!' }}{# note #} " + wrap_in_message_loop(
        "{% if 1 + 1 > 2 %}a{% elif mark in ['x', 'y'] %}b{% else %}c{% endif %}:{{ message.text }}"
    )
    blocks = ChatTemplate(
        source + "{% if not true %}end{% endif %}", [], mark="x"
    ).blocks
    assert blocks == ((Constant("X! "),), (Constant("b:"), Field("text")), ())
    *_, suffix_block = build_turn_template(add_generation_prompt=True).blocks
    assert suffix_block == (Constant("<turn>assistant<text>"),)


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("{{ message.role or 'user' }}:{{ message.text or 'nothing' }}", "user: hi "),
        ("{{ message.role and 'named' }}:{{ message.text and 'said' }}", ":said"),
        ("a \n {{- message.text -}} \n b", "a hi b"),
        ("a {%- if loop.first %} b {% endif -%} c {#- note -#} d", "a b cd"),
    ],
)
def test_fallback_values_and_whitespace_control(body, expected):
    buffer = RenderBuffer()
    ChatTemplate(wrap_in_message_loop(body), []).turn(
        Turn("", " hi ", 0, True, True), buffer
    )
    assert "".join(buffer.chunks) == expected


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        ("7 % loop.index0 if loop.index0 else 'x'", "x0113"),
        ("loop.index0 and 7 % loop.index0", "00113"),
        ("loop.first or 7 % loop.index0 or 'x'", "Truex113"),
        ("loop.index0 % every if every else 'x'", "xxxxx"),
        ("loop.index0 - 1 if loop.index0 >= 1 and loop.index0 <= 3 else ''", "012"),
    ],
)
def test_conditional_and_boolean_expressions_short_circuit(expression, expected):
    buffer = RenderBuffer()
    template = ChatTemplate(
        wrap_in_message_loop("{{ " + expression + " }}"), [], every=0
    )
    for index in range(5):
        template.turn(Turn("user", "hi", index, index == 0, index == 4), buffer)
    assert "".join(buffer.chunks) == expected


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ message.text.__class__ }}"),
        wrap_in_message_loop("{{ open('file') }}"),
        wrap_in_message_loop("{{ message.text[0] }}"),
        wrap_in_message_loop("{{ 'a' * 99 }}"),
        wrap_in_message_loop("{{ (lambda: 1)() }}"),
        wrap_in_message_loop("{{ unknown }}"),
        wrap_in_message_loop("{{ 1 + }}"),
        wrap_in_message_loop("{{ 1 + 'a' }}"),
        wrap_in_message_loop("{{ 1 % 0 }}"),
        wrap_in_message_loop("{{ message.text"),
        wrap_in_message_loop("{% if true %}"),
        wrap_in_message_loop("{% include 'file' %}"),
        wrap_in_message_loop(wrap_in_message_loop("")),
        "{{ message.text }}" + wrap_in_message_loop(""),
        "no loop",
    ],
)
def test_rejects_invalid_or_unsupported_templates(source):
    with pytest.raises(ValueError):
        ChatTemplate(source, [])


def test_long_conversation_parts_concatenate_to_full_text(spark):
    body = "{{ loop.index0 }}{{ message.text }}{{ '' if loop.last else ',' }}"
    rows = [(1, 3 * turn - 7, "user", letter) for turn, letter in enumerate("abcdefg")]
    template = ChatTemplate("[" + wrap_in_message_loop(body) + "]", [])
    parts = sorted(
        format_conversations(
            table(spark, rows[::-1], TURNS_SCHEMA), template, 5
        ).collect()
    )
    assert "".join(part.text for part in parts) == "[0a,1b,2c,3d,4e,5f,6g]"
    assert len(parts) == 5 and not any(part.is_whole for part in parts)


def test_edge_case_rows_round_trip(spark):
    conversations = {
        1: [
            (0, "user", "b"),
            (1, "assistant", "x"),
            (1, "assistant", "x"),
            (1, "user", "a"),
        ],
        2: [(-1, None, None), (None, "assistant", "last")],
        3: [(turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)],
        4: [(0, "user", "long " * 300_000), (1, "assistant", "\\</turn>")],
        None: [(0, "system", "no id")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    formatted = format_conversations(
        table(spark, rows[::-1], TURNS_SCHEMA), build_turn_template(), 4
    )
    assert_same_rows(
        compute_conversation_digests(formatted).drop("formatted_chars"), expected
    )


def test_empty_table(spark):
    formatted = format_conversations(
        table(spark, [], TURNS_SCHEMA), build_turn_template()
    )
    assert compute_conversation_digests(formatted).isEmpty()
