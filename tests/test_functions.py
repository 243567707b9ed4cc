"""Tests for the timestamp, bucket label, number and host column functions."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from logtally.functions.buckets import (
    FIVE_MINUTES,
    LOCAL_DAY,
    ONE_HOUR,
    ONE_MINUTE,
    UTC_DAY,
    Grain,
    format_label,
    parse_label_digits,
    label_to_epoch_seconds,
)
from logtally.functions.numbers import loose_number
from logtally.functions.times import (
    common_log_time,
    to_epoch_micros,
    epoch_time,
    iso_time,
    make_time_format,
)
from logtally.functions.web import canonical_host, ipv4_number, ipv4_text
from tests.support import EPOCH, LABEL_ZONE, at

BULK_HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def parse_label(label):
    return label_to_epoch_seconds(parse_label_digits(label))


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn(col("value"))).collect())


def assert_maps(spark, column_fn, expected, data_type="string"):
    assert evaluate(spark, column_fn, expected, data_type) == expected


def test_iso_time_parses_supported_formats(spark):
    expected = {
        "2024-12-30T06:19:01Z": 1735539541,
        "2024-12-31T00:00:00Z": 1735603200,
        "2024-12-31T23:59:00Z": 1735689540,
        "2024-12-30t06:19:01.987654321z": 1735539541,
        "2024-12-30T15:19+09": 1735539540,
        "2024-12-30T06:19:00-00:00:01": 1735539541,
        "1970-01-01T18:00+18:00": 0,
        "1969-12-31T23:59:59.5Z": -1,
    }
    assert_maps(spark, iso_time, expected)


def test_iso_time_returns_null_for_invalid_input(spark):
    invalid_inputs = (
        None,
        "",
        "2024-12-30T06:19:01",
        "2024-12-30 06:19:01Z",
        "2024-12-30T06:19:01+0900",
        "2024-12-30T06:19:01+18:01",
        "2024-12-30T24:00:00Z",
        "2024-12-30T23:59:60Z",
        "2024-12-30T06:19:01.Z",
        "2024-12-30T06:19:01.1234567890Z",
        "2023-02-29T00:00:00Z",
        "2024-12-30T06:19:01Z\n",
    )
    assert_maps(spark, iso_time, dict.fromkeys(invalid_inputs))


@BULK_HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(st.datetimes(), st.integers(-64800, 64800)), min_size=30))
def test_iso_time_matches_python_datetime(spark, cases):
    timestamps = [
        dt.replace(tzinfo=timezone(timedelta(seconds=offset))) for dt, offset in cases
    ]
    expected = {
        ts.isoformat(): (ts - EPOCH) // timedelta(seconds=1) for ts in timestamps
    }
    assert_maps(spark, iso_time, expected)


def test_common_log_time(spark):
    expected = {
        "30/Dec/2024:15:19:01 +0900": 1735539541,
        "29/Dec/2024:22:19:01 -0800": 1735539541,
        "30/dec/2024:15:19:01 +0900": None,
        "30/Feb/2024:15:19:01 +0900": None,
        "30/Dec/2024:15:19:01": None,
        "[30/Dec/2024:15:19:01 +0900]": None,
    }
    assert_maps(spark, common_log_time, expected)


def test_epoch_time(spark):
    expected = {
        "0": 0,
        "1735539541.9": 1735539541,
        "17355395410": None,
        "-1": None,
        "1.": None,
    }
    assert_maps(spark, epoch_time, expected)


def test_make_time_format_requires_utc_offset():
    with pytest.raises(ValueError, match="needs an offset"):
        make_time_format("yyyy-MM-dd'T'HH:mm:ss'Z'")


def test_make_time_format_uses_offset_from_input_or_argument(spark):
    fixed_offset_format = make_time_format("yyyy/MM/dd HH:mm:ss", "+09:00")
    assert_maps(
        spark,
        fixed_offset_format,
        {"2024/12/30 15:19:01": 1735539541, "yesterday": None},
    )
    inline_offset_format = make_time_format("dd.MM.yyyy HH:mmXXX")
    assert_maps(spark, inline_offset_format, {"30.12.2024 07:19+01:00": 1735539540})


def test_to_epoch_micros_requires_timezone_aware_datetime():
    assert to_epoch_micros(at("1969-12-31T23:59:59.5")) == -500_000
    with pytest.raises(ValueError, match="offset"):
        to_epoch_micros(datetime(2025, 3, 1))


def test_labels_are_parsed_as_utc_plus_nine(spark):
    expected = {
        "202412300619": 1735507140,
        "202412310000": 1735570800,
        "202412312359": 1735657140,
    }
    invalid = (
        "",
        "2024123006",
        "202412302400",
        "202502290000",
        " 202412300619",
        "+02412300619",
    )
    assert_maps(spark, parse_label, expected | dict.fromkeys(invalid))


@BULK_HYPOTHESIS_SETTINGS
@given(st.lists(st.datetimes(), min_size=30))
def test_label_formatting_and_parsing_match_python_datetime(spark, datetimes):
    minutes = [
        dt.replace(second=0, microsecond=0, tzinfo=LABEL_ZONE) for dt in datetimes
    ]
    labels = {
        (minute - EPOCH) // timedelta(seconds=1): f"{minute.year:04}{minute:%m%d%H%M}"
        for minute in minutes
    }
    assert_maps(spark, format_label, labels, "long")
    assert_maps(
        spark, parse_label, {label: seconds for seconds, label in labels.items()}
    )


@pytest.mark.parametrize(
    ("grain", "moment", "label"),
    [
        (ONE_MINUTE, "1969-12-31T23:59:59", "197001010859"),
        (FIVE_MINUTES, "2024-12-30T06:19:59", "202412301515"),
        (FIVE_MINUTES, "2024-12-30T06:20:00", "202412301520"),
        (ONE_HOUR, "2025-03-08T17:30:00", "202503090200"),
        (UTC_DAY, "2024-12-30T23:59:59", "202412300000"),
        (LOCAL_DAY, "2024-12-30T15:00:00", "202412310000"),
        (Grain.of_width(25200), "1970-01-01T13:59:59", "197001011600"),
    ],
)
def test_buckets_are_start_inclusive_and_end_exclusive(spark, grain, moment, label):
    expected = {int(at(moment).timestamp()): label}
    assert_maps(
        spark, lambda seconds: grain.label(grain.start(seconds)), expected, "long"
    )


def test_loose_number_parses_leniently(spark):
    expected = {
        "009": 9,
        " 404 ": 404,
        "+67": 67,
        "1e3": 1000,
        "-0.5": 0,
        "2147483647.99999999999999999999": 2147483647,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "1e-99999999999": 0,
        "0e99999999999": 0,
    }
    invalid_inputs = (
        None,
        "",
        "-",
        ".",
        "NaN",
        "true",
        "1,024",
        "1d",
        "\t1",
        "1e19",
        str(2**63),
    )
    assert_maps(spark, loose_number, expected | dict.fromkeys(invalid_inputs, -1))


@BULK_HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0-9]{1,20}(\.[0-9]{0,20})?([eE][+-]?[0-9]{1,2})?", fullmatch=True
        ),
        min_size=30,
    )
)
def test_loose_number_matches_python_decimal(spark, numeric_strings):
    numbers = {text: int(Decimal(text)) for text in numeric_strings}
    expected = {text: n if -(2**63) <= n < 2**63 else -1 for text, n in numbers.items()}
    assert_maps(spark, loose_number, expected)


def test_canonical_host(spark):
    expected = {
        " WWW.A.Example.:8443 ": "www.a.example",
        "a.example:80.": "a.example:80",
        "a.example..": "a.example.",
        "a.example:": "a.example:",
        "İ.example": "İ.example",
        ":80": "",
    }
    assert_maps(spark, canonical_host, expected)


def test_ipv4_converts_to_and_from_integer(spark):
    numbers = {"0.0.0.0": 0, "0.0.1.2": 258, "255.255.255.255": 2**32 - 1}
    assert_maps(spark, ipv4_number, numbers)
    assert_maps(
        spark, ipv4_text, {number: text for text, number in numbers.items()}, "long"
    )
