"""Test the Avro codec and the jobs that use it against a byte-level reference implementation."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import UTC, datetime

import pytest

from logtally.operators.avro import avro_schema, decode_messages, encode_messages
from logtally.plans.messages import (
    avro_export,
    avro_import,
    grain_consistency_audit,
    record_key_audit,
)
from logtally.plans.repairs import overcount_corrections
from logtally.statistic import BYTES, RECORD_KEYS, RECORD_SCHEMA, STATUS
from logtally.streaming.consumers import avro_consumer_job
from tests import wire
from tests.support import (
    EPOCH,
    LABEL_ZONE,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def create_records_df(spark, rows):
    return spark.createDataFrame(rows, f"schema_id int, {RECORD_SCHEMA}")


def published(data_dir):
    """Return the ID, topic, key and decoded record of every message, oldest first."""
    rows = collect_sorted_rows(
        run_sql(data_dir, "SELECT * EXCLUDE (flushed_at) FROM avro_messages")
    )
    return [(*envelope, wire.decode(payload)) for *envelope, payload in rows]


def parse_time_label(label):
    if not re.fullmatch("[0-9]{12}", label):
        return None
    try:
        return datetime.strptime(label, "%Y%m%d%H%M").replace(tzinfo=LABEL_ZONE)
    except ValueError:
        return None


def test_encoding_matches_known_keys_and_payloads(spark):
    rows = [
        (1, "202412301515", "a.example", 200, 3),
        (258, "202412301515", "a.example", None, 367),
    ]
    strings_hex = "1832303234313233303135313512612E6578616D706C65"
    assert_same_rows(
        encode_messages(create_records_df(spark, rows)).selectExpr(
            "msg_key", "hex(payload)"
        ),
        [
            ("202412301515_a.example_200", f"0000000001{strings_hex}900306"),
            ("202412301515_a.example", f"0000000102{strings_hex}DE05"),
        ],
    )


def test_numbers_and_strings_of_varying_length_round_trip(spark):
    totals = [
        sign * 2**bits - delta
        for bits in range(63)
        for sign in (1, -1)
        for delta in (0, 1)
    ]
    rows = [(2, "", "a", None, total) for total in {*totals, 2**63 - 1, -(2**63)}]
    rows += [(1, "x", "a", code, 0) for code in totals if -(2**31) <= code < 2**31]
    rows += [
        (1, "é" * size, "😀" * size, 200, 1) for size in (0, 15, 16, 32, 2048, 5000)
    ]
    messages = encode_messages(create_records_df(spark, rows)).select("payload")

    encoded = [
        (wire.encode(*(field for field in row if field is not None)),) for row in rows
    ]
    assert_same_rows(messages, encoded)
    assert_same_rows(
        decode_messages(messages).select("schema_id", *RECORD_KEYS, "total"), rows
    )


@pytest.mark.parametrize(("statistic", "httpcode"), [(STATUS, 503), (BYTES, None)])
def test_apache_avro_decodes_messages_with_published_schema(spark, statistic, httpcode):
    row = (statistic.schema_id, "202503051200", "가게.example", httpcode, 2**40)
    body = encode_messages(create_records_df(spark, [row])).first().payload[5:]

    avro = spark._jvm.org.apache.avro
    schema = avro.Schema.Parser().parse(avro_schema(statistic, "Total", "example"))
    decoder = avro.io.DecoderFactory.get().binaryDecoder(bytearray(body), None)
    record = json.loads(
        avro.generic.GenericDatumReader(schema).read(None, decoder).toString()
    )

    assert list(record) == ["stat_date", *statistic.dimensions, statistic.measure]
    assert list(record.values()) == [field for field in row[1:] if field is not None]


def test_export_uses_custom_schema_ids(spark, data_dir, folder):
    expected = [
        (
            topic,
            "_".join(map(str, row[:-1])),
            wire.encode(schema_id, *row).hex().upper(),
        )
        for table, topic, schema_id in (
            ("status_totals", "T_JOB_1H_HTTPCODE", 70000),
            ("byte_totals", "T_JOB_1H_BYTES", 2),
        )
        for row in collect_sorted_rows(run_sql(data_dir, f"FROM {table}"))
    ]
    assert_same_rows(
        avro_export(spark, data_dir, folder.path, status_schema_id=70000), expected
    )
    assert len((folder / "messages").names("topic=")) == 2


def test_export_rejects_duplicate_schema_ids(spark, odd_dir):
    with pytest.raises(ValueError, match="schema id"):
        avro_export(spark, odd_dir, status_schema_id=2)


def test_import_matches_reference_decoder(spark, data_dir):
    def to_column_values(record):
        if record is None:
            return False, *[None] * 6
        *keys, total = record
        return True, *keys, *((total, None) if record[0] == 1 else (None, total))

    messages = published(data_dir)
    expected = [
        (record_id, topic, *to_column_values(record))
        for record_id, topic, _, record in messages
    ]
    assert_same_rows(avro_import(spark, data_dir), expected)


def test_key_audit_reports_mismatched_keys(spark, data_dir):
    expected = [
        (record_id, topic, key, wire.build_message_key(*record[1:4]))
        for record_id, topic, key, record in published(data_dir)
        if record and key != wire.build_message_key(*record[1:4])
    ]
    assert_same_rows(record_key_audit(spark, data_dir), expected)


def test_consumer_keeps_latest_total_and_quarantines_malformed_messages(
    spark, data_dir, folder
):
    messages = published(data_dir)
    latest_by_key = {
        (topic, wire.build_message_key(*record[1:4])): (*record[1:], record_id)
        for record_id, topic, _, record in messages
        if record
    }
    totals = avro_consumer_job(spark, data_dir, folder.path)

    assert_same_rows(totals, [(*key, *value) for key, value in latest_by_key.items()])
    quarantine = spark.read.parquet((folder / "quarantine").path)
    malformed = [envelope for *envelope, record in messages if not record]
    assert_same_rows(quarantine.select("record_id", "topic", "msg_key"), malformed)


def test_grain_audit_compares_totals_with_finer_grain_rollups(spark, data_dir):
    messages = published(data_dir)
    latest_totals = {
        (topic, *record[:4]): record[4] for _, topic, _, record in messages if record
    }
    reported, rollups = {}, defaultdict(int)
    for (topic, schema_id, label, host, httpcode), total in latest_totals.items():
        suffix = "HTTPCODE" if schema_id == 1 else "BYTES"
        topic_5m, topic_1h, topic_1d = (
            f"T_JOB_{grain}_{suffix}" for grain in ("5M", "1H", "1D")
        )
        if (timestamp := parse_time_label(label)) is None:
            continue
        if topic in (topic_1h, topic_1d):
            reported[topic, wire.build_message_key(label, host, httpcode)] = total
        if topic == topic_5m:
            rollups[
                topic_1h, wire.build_message_key(f"{label[:10]}00", host, httpcode)
            ] += total
        if topic == topic_1h:
            day = timestamp.astimezone(UTC).date().isoformat().replace("-", "")
            rollups[
                topic_1d, wire.build_message_key(f"{day}0000", host, httpcode)
            ] += total

    expected = [
        (
            *key,
            reported.get(key),
            rollups.get(key),
            reported.get(key, 0) - rollups.get(key, 0),
        )
        for key in {*reported, *rollups}
    ]
    assert_same_rows(grain_consistency_audit(spark, data_dir), expected)


def test_corrections_recompute_hourly_and_daily_totals_from_five_minute_totals(
    spark, tmp_path
):
    totals = [
        ("5M", "202503060800", 1),
        ("5M", "202503060800", 3),
        ("5M", "202503060755", 4),
        ("1H", "202503060800", 3),
        ("1H", "202503010000", 9),
        ("1D", "202503050000", 12),
    ]
    messages = [
        (
            record_id,
            f"T_JOB_{grain}_BYTES",
            EPOCH,
            None,
            wire.encode(2, label, "a", total),
        )
        for record_id, (grain, label, total) in enumerate(totals)
    ]
    expected = [
        ("T_JOB_1H_BYTES", "202503060700_a", None, 4, "unpublished"),
        ("T_JOB_1D_BYTES", "202503050000_a", 12, 7, "overcount"),
    ]
    data_dir = write_tables(tmp_path, avro_messages=messages)
    assert_same_rows(overcount_corrections(spark, data_dir), expected)


def test_corrections_skip_bucket_when_latest_five_minute_message_is_malformed(
    spark, tmp_path
):
    messages = []
    for host, latest_trim_bytes in (("a_cut", 1), ("whole", 0)):
        for grain, total, trim_bytes in (
            ("5M", 4, 0),
            ("1H", 500, 0),
            ("1D", 604, 0),
            ("5M", 604, latest_trim_bytes),
        ):
            label = "202503050000" if grain == "1D" else "202503060800"
            encoded = wire.encode(2, label, host, total)
            key_and_payload = f"{label}_{host}", encoded[: len(encoded) - trim_bytes]
            messages.append(
                (len(messages), f"T_JOB_{grain}_BYTES", EPOCH, *key_and_payload)
            )
    result = overcount_corrections(
        spark, write_tables(tmp_path, avro_messages=messages)
    )
    assert_same_rows(
        result, [("T_JOB_1H_BYTES", "202503060800_whole", 500, 604, "undercount")]
    )


def test_no_corrections_remain_after_publishing(spark, data_dir, tmp_path, folder):
    assert not overcount_corrections(spark, data_dir, folder.path).isEmpty()
    corrections = spark.read.parquet((folder / "messages").path).select(
        "topic", "msg_key", "payload"
    )
    messages = collect_sorted_rows(run_sql(data_dir, "FROM avro_messages"))
    for record_id, (topic, *message) in enumerate(
        collect_sorted_rows(corrections), messages[-1][0] + 1
    ):
        messages.append((record_id, topic, EPOCH, *message))
    assert overcount_corrections(
        spark, write_tables(tmp_path, avro_messages=messages)
    ).isEmpty()
