"""Tests for strict JSON parsing, validation order, and delimited file loading.

The invalid payloads in this module are synthetic test data.
"""

from __future__ import annotations

import json
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from logtally.functions.payloads import json_skeleton
from logtally.operators.validation import (
    check_messages,
    check_requests,
    is_valid,
    parse_payloads,
    rejected_messages,
    valid_requests,
)
from logtally.plans.ingest import DelimitedLogLoader, parse_logs, project_events
from logtally.plans.quality import payload_schema_drift
from logtally.sources.delimited import read_delimited, write_delimited
from logtally.sources.tables import read_table
from logtally.streaming.ingest import DeadLetterSink, dead_letter_sink
from tests.support import (
    EPOCH,
    VALID_RECORD,
    to_arrow_table,
    assert_same_rows,
    payload,
    write_tables,
)

MISSING, INVALID = "JSON_E_0001", "JSON_E_0002"

ACCEPTED_CASES = [
    {},
    {"extra": 1},
    {"method": ""},
    {"ip": "0.0.0.0"},
    {"ip": "255.255.255.255"},
    *({"status": status} for status in (0, 999, "200", 200.9)),
    *({"bytes": size} for size in (0, 2147483647, "67", 12.9)),
    {"timestamp": "2024-12-30T15:19+09:00"},
]
REJECTED_CASES = [
    ({"ip": None, "bytes": None}, (MISSING, "ip", None)),
    ({"bytes": None, "status": None}, (MISSING, "bytes", None)),
    ({"method": None, "path": None}, (MISSING, "method", None)),
    ({"path": None, "status": None}, (MISSING, "path", None)),
    ({"status": None, "timestamp": None}, (MISSING, "status", None)),
    ({"timestamp": None, "user_agent": None}, (MISSING, "timestamp", None)),
    ({"user_agent": None, "ip": "x"}, (MISSING, "user_agent", None)),
    *(
        ({"ip": ip, "status": -1}, (INVALID, "ip", ip))
        for ip in (
            "256.1.1.1",
            "01.2.3.4",
            "1.2.3",
            "::1",
            "localhost",
            "",
            "1.2.3.4\n",
        )
    ),
    ({"status": "abc"}, (INVALID, "status", "-1")),
    ({"status": 1000, "bytes": -1}, (INVALID, "status", "1000")),
    ({"bytes": 2147483648, "timestamp": "x"}, (INVALID, "bytes", "2147483648")),
    *(({"bytes": size}, (INVALID, "bytes", "-1")) for size in (-1, "-", [1], True)),
    ({"timestamp": "x", "host": None}, (INVALID, "timestamp", "x")),
    ({"host": None}, (MISSING, "host", None)),
]
MALFORMED = [
    None,
    "",
    " ",
    "42",
    "null",
    '""',
    "{'ip':'x'}",
    '{"a":NaN}',
    '{"a":1,}',
    '{"ip":"\\q,"x":"1"}',
    '{"a":"\t"}',
    "\ufeff{}",
    payload()[:-1],
    f"[{payload()}]",
    *(
        payload() + suffix
        for suffix in ("x", "}", "{}", ",{}", "]}", '],"x":[{}', ',{"ip":"x"}]}')
    ),
]


def create_messages_df(spark, payloads):
    return spark.createDataFrame([(text,) for text in payloads], "payload string")


def is_strict_object(text):
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


@pytest.fixture(scope="module")
def verdicts(spark):
    payloads = [
        payload(**fields)
        for fields in (*ACCEPTED_CASES, *(case[0] for case in REJECTED_CASES))
    ]
    results = check_messages(create_messages_df(spark, payloads + MALFORMED)).collect()
    return {
        row.payload: (row.error_code, row.error_field, row.error_value)
        for row in results
    }


@pytest.fixture(scope="module")
def mutated_payloads():
    rng = Random(0)
    original = payload(extra={"list": [1.5, 'a":"', None], "b\\": True})
    payloads = set()
    for _ in range(20000):
        text = original
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *'{}[]",:\\ 0e-\n'])
            text = text[:position] + inserted + text[position + rng.randrange(3) :]
        payloads.add(text)
    return sorted(payloads)


@pytest.mark.parametrize("fields", ACCEPTED_CASES, ids=str)
def test_accepts_valid_payloads(verdicts, fields):
    assert verdicts[payload(**fields)] == (None, None, None)


@pytest.mark.parametrize(("fields", "reason"), REJECTED_CASES, ids=str)
def test_reports_first_failed_check(verdicts, fields, reason):
    assert verdicts[payload(**fields)] == reason


@pytest.mark.parametrize("text", MALFORMED)
def test_payload_must_be_a_single_strict_json_object(verdicts, text):
    assert verdicts[text] == ("MALFORMED", "value", None)


def test_strict_parsing_matches_python_json_on_mutated_payloads(
    spark, mutated_payloads
):
    parsed_df = parse_payloads(create_messages_df(spark, mutated_payloads)).filter(
        "fields IS NOT NULL"
    )
    accepted = {row.payload for row in parsed_df.select("payload").collect()}
    assert accepted == set(filter(is_strict_object, mutated_payloads))


def test_dead_letter_prefilter_skips_parsing_valid_payloads(spark, folder):
    valid = [
        payload(),
        payload(path='/é"', tags=["a", 1.5]),
        json.dumps(VALID_RECORD, indent=1),
    ]
    messages_df = create_messages_df(spark, [*valid, payload(status=1000)])
    with patch(
        "logtally.operators.validation.parse_payloads", wraps=parse_payloads
    ) as parse_spy:
        DeadLetterSink(messages_df, folder).stages()
    assert_same_rows(
        parse_spy.call_args.args[0].select("payload"), [(payload(status=1000),)]
    )


def test_prefiltered_rejections_match_full_validation(spark):
    cases = [
        payload(**fields)
        for fields in (*ACCEPTED_CASES, *(case[0] for case in REJECTED_CASES))
    ]
    date_cases = [
        payload(timestamp=f"{year}-{month:02}-{day:02}T23:59:59{offset}")
        for year in (1000, 2024, 2025, 9999)
        for month in range(14)
        for day in range(33)
        for offset in ("Z", "-17:59", "+18:01")
    ]
    duplicate_key_cases = [
        f'{payload()[:-1]},"{name}":{value}}}'
        for name in (*VALID_RECORD, r"ip", "extra")
        for value in (
            "null",
            '"x"',
            "01",
            "[1,]",
            '{"a":1,}',
            r'"\x"',
            r'"\u12"',
            r'"\ud800"',
        )
    ]
    nested_cases = [
        json.dumps(
            {key: value for key, value in VALID_RECORD.items() if key != name} | inner
        )
        for name in VALID_RECORD
        for inner in ({}, {"inner": VALID_RECORD})
    ]
    original = payload(tags=[1.5, 'é"', None], inner={"a": True})
    mutated_cases = [
        original[:position] + inserted + original[position + removed :]
        for position in range(len(original) + 1)
        for inserted in ("", *'{}[]",:\\ 0e-.\n\x0c')
        for removed in (0, 1)
    ]
    messages_df = create_messages_df(
        spark,
        [
            None,
            *cases,
            *date_cases,
            *duplicate_key_cases,
            *nested_cases,
            *MALFORMED,
            *mutated_cases,
        ],
    )
    assert_same_rows(
        rejected_messages(messages_df), check_messages(messages_df).filter(~is_valid())
    )


def test_json_skeleton_preserves_field_names_types_and_syntax_errors(
    spark, mutated_payloads
):
    def get_field_types(text):
        fields = json.loads(text) if is_strict_object(text) else None
        return fields and {name: type(value) for name, value in fields.items()}

    skeletons_df = create_messages_df(spark, mutated_payloads).select(
        "payload", json_skeleton(col("payload"))
    )
    for text, skeleton in skeletons_df.collect():
        assert get_field_types(skeleton) == get_field_types(text), text


def test_numeric_literals_keep_original_formatting(spark, tmp_path):
    text = (
        payload(timestamp=1739318531.811, path="1.5")[:-1]
        + ',"status":2e2,"bytes": 12.50}'
    )
    data_dir = write_tables(tmp_path, log_messages=[(0, 0, EPOCH, "key", text)])

    parsed_df = parse_logs(spark, data_dir).select(
        "timestamp", "path", "status", "bytes"
    )
    assert_same_rows(parsed_df, [("1739318531.811", "1.5", "2e2", "12.50")])
    assert dead_letter_sink(spark, data_dir).first().error_value == "1739318531.811"


def write_records_with_extra_fields(directory, fragments):
    """Write one message per JSON fragment, appending it after the valid record's fields."""
    payloads = (f"{payload()[:-1]},{fragment}}}" for fragment in fragments)
    messages = [
        (message_id, 0, EPOCH, "key", text) for message_id, text in enumerate(payloads)
    ]
    return write_tables(directory, log_messages=messages)


def test_numbers_are_not_rounded_or_reformatted(spark, tmp_path):
    fragments = [
        '"bytes":2147483647.99999999999',
        '"status":199.99999999999999999',
        '"host":12345678.5',
        '"host":[-0, {"a":1.50}, ":1.0,"]',
        '"host":"\\":1.0,"',
        '"ip":1e3',
        '"bytes":1e400',
        '"timestamp":1739318531.811,"up":{"timestamp":1.5}',
    ]
    data_dir = write_records_with_extra_fields(tmp_path, fragments)

    assert_same_rows(
        project_events(spark, data_dir).drop("stat_date"),
        [
            (0, "a.example", 200, 2147483647),
            (1, "a.example", 199, 100),
            (2, "12345678.5", 200, 100),
            (3, '[-0,{"a":1.50},":1.0,"]', 200, 100),
            (4, '":1.0,', 200, 100),
        ],
    )
    dead_letters_df = dead_letter_sink(spark, data_dir).select(
        "message_id", "error_value"
    )
    assert_same_rows(dead_letters_df, [(5, "1e3"), (6, "-1"), (7, "1739318531.811")])
    assert parse_logs(spark, data_dir).filter("message_id = 6").first().bytes == "1e400"


def test_accepts_deeply_nested_json_and_long_tokens(spark, tmp_path):
    name = 'n"' * 30_000
    nested = json.dumps({"n" * 60_000: 1}, separators=(",", ":"))
    fragments = [
        f'"deep":{"[" * 1100}{"]" * 1100}',
        f'"number":{"9" * 1100}',
        f"{json.dumps(name)}:null",
        f'"host":{nested}',
        f'"{"n" * 60_000}\\q":1',
    ]
    data_dir = write_records_with_extra_fields(tmp_path, fragments)

    hosts_df = project_events(spark, data_dir).select("message_id", "hostname")
    assert_same_rows(hosts_df, enumerate(["a.example"] * 3 + [nested]))
    rare_fields_df = payload_schema_drift(spark, data_dir).filter("messages = 1")
    expected = [
        ("deep", "array"),
        ("number", "number"),
        (name, "null"),
        ("host", "object"),
    ]
    assert_same_rows(rare_fields_df.select("field_name", "json_type"), expected)


def test_large_payloads_are_fully_parsed_in_linear_time(spark, tmp_path):
    large_payload = payload(path='/"' * 500_000, bytes="0" * 100_000 + "7")
    payloads = (large_payload, large_payload[: len(large_payload) // 2])
    messages = [
        (message_id, 0, EPOCH, "key", text) for message_id, text in enumerate(payloads)
    ]
    data_dir = write_tables(tmp_path, log_messages=messages)

    assert_same_rows(
        project_events(spark, data_dir).select("message_id", "bytes"), [(0, 7)]
    )
    field_counts_df = payload_schema_drift(spark, data_dir).select(
        "field_name", "messages"
    )
    assert_same_rows(field_counts_df, [(name, 1) for name in VALID_RECORD])


def test_valid_requests_filter_matches_check_requests(spark, data_dir):
    archive_df = read_table(spark, data_dir, "access_log")
    valid_df = check_requests(archive_df).filter(is_valid())
    assert_same_rows(
        valid_df.select("request_id"), valid_requests(archive_df).select("request_id")
    )


def test_delimited_round_trip_preserves_values(spark, folder):
    values = (
        None,
        "",
        " ",
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "a\r\nb",
        "\\",
        '\\"',
        "#",
        "null",
        "가\0",
    )
    rows = [(line_id, *[value] * 8) for line_id, value in enumerate(values)]
    write_delimited(
        spark.createDataFrame(to_arrow_table("text_log", rows)), folder.path
    )
    assert_same_rows(read_delimited(spark, folder.path), [(*row, None) for row in rows])


def test_loader_is_idempotent_and_quarantines_invalid_lines_unchanged(
    spark, odd_dir, folder
):
    lines_df = read_table(spark, odd_dir, "text_log")
    write_delimited(lines_df, (folder / "files").path)
    loader = DelimitedLogLoader(folder)
    loader.load((folder / "files").path, load_id=3)
    loader.load((folder / "files").path, load_id=3)

    assert_same_rows(loader.outcomes().select("line_id"), lines_df.select("line_id"))
    rejected_df = lines_df.join(loader.events.read(), "line_id", "left_anti")
    assert 0 < rejected_df.count() < lines_df.count()
    assert_same_rows(loader.quarantine.read().select("line.*"), rejected_df)


def test_every_line_of_corrupt_file_is_loaded_or_quarantined(spark, tmp_path, folder):
    fields = "1735539541,a.example,192.0.2.1,GET,/,200,100"
    malformed = [
        (2, f"2,{fields},Mozilla (KHTML, like Gecko)"),
        (None, f"three,{fields},agent"),
        (4, f"4,{fields}"),
        (None, ""),
        (5, f'5,{fields},"unclosed'),
    ]
    unclosed_quote = (9, f'9,{fields},"cut')
    lines = [
        f"1,{fields},first",
        *(text for _, text in malformed),
        f'6,{fields},a 6" screen',
        f'7,{fields},"looks like\n\n8,{fields},a record\n"""',
        unclosed_quote[1],
        f"10,{fields},last",
    ]
    (tmp_path / "damaged.csv").write_text("\n".join(lines))
    loader = DelimitedLogLoader(folder)
    loader.load(str(tmp_path / "damaged.csv"))

    agents = {
        1: "first",
        6: 'a 6" screen',
        7: f'looks like\n\n8,{fields},a record\n"',
        10: "last",
    }
    assert_same_rows(
        loader.events.read().select("line_id", "user_agent"), agents.items()
    )
    quarantined_df = loader.quarantine.read().select(
        "line_id", "error_value", "error_code"
    )
    assert_same_rows(
        quarantined_df, [(*row, "MALFORMED") for row in (*malformed, unclosed_quote)]
    )
