"""Strict parsing of JSON log payloads.

``from_json`` parses fractional numbers as doubles and rejects very long numbers and field names.
Neither limitation applies to string values, so in the few affected payloads these tokens are quoted
as strings between random markers that producers cannot predict. Markers are stripped after parsing.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    struct,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(2**31 - 1),
}
_SENTINEL = f"s{secrets.token_hex(6)}"
_CORRUPT_RECORD_COLUMN = "corrupt"
_LONG_NAME_THRESHOLD = 10_000

_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_UNESCAPED_STRING_BODY = r'[^"\\\x00-\x1f]*+'
_STRING = f'"{_STRING_BODY}"'

# Matches any JSON number other than a short integer, when followed by a value terminator.
_LOSSY_NUMBER = r"(?=-0|-?\d++[.eE]|-?\d{19})-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*+[,}\]])"
_VALUE_PREFIX = r"[:,\[]\s*+"
_NUMBER_MARKERS = f'"{_SENTINEL}a', f'{_SENTINEL}b"'
_NAME_MARKERS = f'"{_SENTINEL}c":', f',"{_SENTINEL}d"'
# Also match unquoted markers: parsing strips the quotes when a number is a field's entire value.
_ANY_MARKER = "|".join([*_NUMBER_MARKERS, *_NAME_MARKERS, f"{_SENTINEL}[ab]"])

# Matches any string, even if unterminated, and for a key, the unescaped string or number after it.
_MEMBER = (
    rf'(?<name>"{_STRING_BODY}"?)'
    rf'(?:(?<colon> *+: *+)(?:(?<quote>"){_UNESCAPED_STRING_BODY}"|(?<digit>[1-9])[0-9]*+))?'
)
# Matches a bracket or a string, and for a key, its string value or its value's first character.
_STRUCTURAL_TOKEN = rf"[\[\]{{}}]|{_STRING}(?:\s*+:\s*+(?:{_STRING}|.))?"


def parse_json_with_sentinel(payload: Column, names: Sequence[str]) -> Column:
    """Parse the top-level fields ``names`` as strings; unpack with ``extract_valid_object``.

    ``from_json`` stops after the first value and ignores trailing content. To detect that, the
    payload is parsed as the first entry of a map whose second key is an unpredictable sentinel.
    The sentinel is in that position only if the payload is exactly one JSON value. It maps to an
    object if tokens were quoted, and to null otherwise.
    """

    def add_sentinel(text: Column, flag: str) -> Column:
        return concat(
            lit(f'{{"{_SENTINEL}":{{"":'), text, lit(f',"{_SENTINEL}":{flag}}}}}')
        )

    has_lossy_number = payload.rlike(_VALUE_PREFIX + _LOSSY_NUMBER)
    needs_quoting = has_lossy_number | (octet_length(payload) > _LONG_NAME_THRESHOLD)
    fields_ddl = ", ".join(f"`{name}`: string" for name in names)
    return from_json(
        when(
            needs_quoting, add_sentinel(_quote_unsafe_tokens(payload), "{}")
        ).otherwise(add_sentinel(payload, "null")),
        f"{_SENTINEL} map<string, struct<{fields_ddl}>>, {_CORRUPT_RECORD_COLUMN} string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )


def extract_valid_object(parsed: Column, names: Sequence[str]) -> Column:
    """Return the parsed fields as a struct, or null unless the payload is one valid JSON object."""
    entries = parsed[_SENTINEL]
    is_valid = parsed[_CORRUPT_RECORD_COLUMN].isNull() & (
        get(map_keys(entries), 1) == _SENTINEL
    )
    fields, quoted_flag = (get(map_values(entries), index) for index in (0, 1))
    unwrapped = (
        regexp_replace(fields[name], _ANY_MARKER, "").alias(name) for name in names
    )
    return when(
        is_valid, when(quoted_flag.isNull(), fields).otherwise(struct(*unwrapped))
    )


def is_simple_object(
    payload: Column, field_patterns: Mapping[str, str | None]
) -> Column:
    """Check by regex whether ``payload`` is a valid JSON object with all the given fields.

    Each field's raw JSON must match its pattern, or be a string if it has none. False does not
    imply invalid: it is also returned for escaped keys and values nested more than one level deep.
    """
    ws = r"[ \t\r\n]*+"
    ascii_text = _printable_ascii_except('"\\') + "*+"
    non_ascii_or_escape = r'[^\x00-\x7f]|\\["\\/bfnrt]|\\u\p{XDigit}{4}'
    string = f'"{ascii_text}(?:(?:{non_ascii_or_escape}){ascii_text})*+"'
    scalar = rf"(?:{string}|-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false|null)"
    colon = f"{ws}:{ws}"

    def build_list_pattern(item: str, start: str, end: str) -> str:
        return rf"\{start}{ws}(?:{item}{ws}(?:,{ws}(?!\{end})|(?=\{end})))*+\{end}"

    flat_value = "|".join(
        [
            scalar,
            build_list_pattern(scalar, *"[]"),
            build_list_pattern(string + colon + scalar, *"{}"),
        ]
    )
    key_patterns = [rf'\Q{name}\E"' for name in field_patterns]
    # Each field captures an empty group, so its backreference fails if the field is missing.
    member_patterns = [
        f"{key}{colon}(?:{value or string})(?<has{index}>)"
        for index, (key, value) in enumerate(zip(key_patterns, field_patterns.values()))
    ]
    presence_checks = "".join(rf"\k<has{index}>" for index in range(len(key_patterns)))
    member_patterns.append(
        f'(?!{"|".join(key_patterns)}){ascii_text}"{colon}(?:{flat_value})'
    )
    object_pattern = build_list_pattern(f'"(?:{"|".join(member_patterns)})', *"{}")
    return coalesce(
        payload.rlike(rf"^{ws}{object_pattern}{ws}\z{presence_checks}"), lit(False)
    )


def json_skeleton(payload: Column) -> Column:
    """Normalize ``payload`` by emptying unescaped string values and reducing integers to one digit.

    The skeleton preserves the payload's field names, types and syntax errors, but has much lower
    cardinality across a stream.
    """
    return regexp_replace(payload, _MEMBER, "${name}${colon}${quote}${quote}${digit}")


def field_types(payload: Column) -> Column:
    """Return a valid JSON object's top-level ``(field_name, json_type)`` pairs in source order."""

    def scan_token(state: Column, token: Column) -> Column:
        last_char = right(token, lit(1))
        depth_delta = last_char.isin("{", "[").cast("int") - last_char.isin(
            "}", "]"
        ).cast("int")
        is_top_level_member = (state["depth"] == 1) & token.startswith('"')
        members = when(is_top_level_member, array_append(state["members"], token))
        return struct(
            (state["depth"] + depth_delta).alias("depth"),
            members.otherwise(state["members"]).alias("members"),
        )

    init_state = struct(lit(0), array()).cast(
        "struct<depth: int, members: array<string>>"
    )
    state = aggregate(
        regexp_extract_all(payload, lit(_STRUCTURAL_TOKEN), 0), init_state, scan_token
    )
    return transform(state["members"], _parse_name_and_type)


def _printable_ascii_except(excluded: str) -> str:
    """Build a regex character class of printable ASCII characters not in ``excluded``.

    Individually listed characters compile to a single lookup table, which is faster than ranges.
    """
    chars = "".join(
        rf"\x{code:02x}" for code in range(0x20, 0x7F) if chr(code) not in excluded
    )
    return f"[{chars}]"


def _parse_name_and_type(member: Column) -> Column:
    name = regexp_extract(member, f'"({_STRING_BODY})"', 1)
    last_char = right(member, lit(1))
    unescaped = from_json(concat(lit('["'), name, lit('"]')), "array<string>")[0]
    json_type = (
        when(last_char == '"', "string")
        .when(last_char == "n", "null")
        .when(last_char == "{", "object")
        .when(last_char == "[", "array")
        .when(last_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    field_name = when(name.contains("\\"), unescaped).otherwise(name)
    return struct(field_name.alias("field_name"), json_type.alias("json_type"))


def _quote_unsafe_tokens(payload: Column) -> Column:
    """Rewrite long keys and lossy numbers as string values. Malformed JSON remains malformed."""
    long_name_pattern = (
        rf'(?="(?:[^"\\]|\\.){{{_LONG_NAME_THRESHOLD}}}+){_STRING}(?=\s*+:)'
    )
    with_short_names = _wrap_tokens(
        payload, r"[{,]\s*+", long_name_pattern, _NAME_MARKERS
    )
    return _wrap_tokens(with_short_names, _VALUE_PREFIX, _LOSSY_NUMBER, _NUMBER_MARKERS)


def _wrap_tokens(
    payload: Column, prefix: str, token: str, markers: tuple[str, str]
) -> Column:
    """Insert ``markers`` around each ``token`` that follows ``prefix`` outside a string literal."""
    skipped = rf'(?:{_STRING}|(?!{prefix}{token})[^"])*+'
    return regexp_replace(
        payload, rf"\G({skipped}{prefix})({token})", "$1{}$2{}".format(*markers)
    )
