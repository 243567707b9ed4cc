"""Generate small test tables with a high proportion of edge cases.

All data is synthetic, and the malformed payloads are intentional. Values are sampled from small
sets so that ties, duplicates and exact boundary values are common.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

from tests import wire
from tests.support import VALID_RECORD, at, format_time_label, payload, write_tables

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

HOSTS = (
    "a.example",
    "A.EXAMPLE",
    " a.example.:80",
    "a_200",
    "",
    "null",
    "İ.가게",
    "￮",
    "😀",
)
INVALID_TIME_LABELS = (
    "",
    "202502300000",
    "202503052400",
    " 202503051200",
    "20250305120０",
    "202503051200\n",
)
ADDRESSES = (
    "10.0.0.1",
    "10.0.0.2",
    "10.0.1.1",
    "10.1.0.1",
    "0.0.0.0",
    "255.255.255.255",
)
STATUSES = (200, 200, 200, 304, 399, 404, 499, 500, 599, 600, 0, 999)
SIZES = (0, 1, 100, 100, 2147483647)
PATHS = (
    "/",
    "/a",
    "/a?x=1",
    "/A",
    "/a/",
    "?q",
    "",
    "/b?c?d",
    "/😀",
    "/￮",
    "/app.js",
    "/a\0b",
)
AGENTS = ("agent/1", "agent/2", "", "ExampleBOT/1")

# Around the epoch, UTC and local midnight, a daylight-saving gap, and the jobs' default cutoffs.
BASE_TIMESTAMPS = (
    "1969-12-31T23:59:59",
    "2025-02-27T04:30",
    "2025-02-28T15:00",
    "2025-03-01T00:00",
    "2025-03-05T03:00",
    "2025-03-08T17:30",
    "2036-02-07T06:28",
)
TIMESTAMP_OFFSET_SECONDS = (
    -3600,
    -1800,
    -1,
    -0.001,
    0,
    0,
    0.0005,
    1,
    299,
    1800,
    1800.001,
    3600,
    3600.0005,
    3601,
)
ARRIVAL_LAG_SECONDS = (
    -7200,
    -3600,
    -0.5,
    0,
    1,
    1,
    3600,
    3601,
    3900,
    3900.001,
    7199.9,
    7200,
    10**8,
)

EDGE_CASE_VALUES = {
    "ip": ("", "::1", "::ffff:10.0.0.1", "01.2.3.4", "1.2.3.4\n", "256.1.1.1"),
    "status": (
        "",
        " 404 ",
        "009",
        "2e2",
        "200.9",
        "-0.5",
        "-1",
        "1000",
        "abc",
        "２００",
        "0x10",
    ),
    "bytes": (
        "-",
        "+67",
        ".5",
        "1e3",
        "2147483647.9",
        "2147483648",
        "NaN",
        "1,024",
        "9" * 19,
    ),
    "timestamp": (
        "2025-03-01t09:00+09",
        "2025-03-01T00:00:00.999999999z",
        "2025-03-01T00:00:00-17:59:59",
        "2025-03-01T00:00:00+18:01",
        "2025-03-01T00:00:00+0900",
        "2025-03-01T00:00:00",
        "2025-02-29T00:00:00Z",
        "01/Mar/2025:08:59:59 +0900",
        "31/Feb/2025:00:00:00 +0000",
        "1740787200.5",
    ),
    "path": ('/"quoted",comma', "/line\nbreak\r\n", "\\", " ", "#"),
    "user_agent": ("",),
}
MALFORMED = (
    None,
    "",
    "42",
    "null",
    "{'ip':1}",
    payload()[:-1],
    payload() * 2,
    f"[{payload()}]",
)
EDGE_CASE_PAYLOADS = (
    "{}",
    f" {payload()}\t",
    payload(extra={"status": 1, "list": ["}", {}]}, Status="a:", flag=True, none=None),
    payload()[:-1] + ',"status":"404","host":7}',
    payload()[:-1] + ',"ip":null}',
    payload(bytes=[1]),
    payload().replace('"ip":', '"\\u0069p" :\n'),
)


def write_edge_case_tables(directory: Path, seed: int = 0) -> str:
    """Generate all source tables and write them to ``directory``."""
    rng = Random(seed)
    return write_tables(
        directory,
        log_messages=_generate_log_messages(rng),
        access_log=_add_duplicates(rng, _generate_access_log(rng)),
        text_log=_generate_text_log(rng),
        dead_letters=_add_duplicates(rng, _generate_dead_letters(rng)),
        status_deltas=_generate_feed(rng, with_status=True),
        byte_deltas=_generate_feed(rng, with_status=False),
        status_updates=_add_duplicates(rng, _generate_feed(rng, with_status=True)),
        byte_updates=_add_duplicates(rng, _generate_feed(rng, with_status=False)),
        status_totals=_generate_status_totals(rng),
        byte_totals=_generate_byte_totals(rng),
        avro_messages=_generate_avro_messages(rng),
    )


def _add_duplicates(rng: Random, rows: Iterator[tuple]) -> list[tuple]:
    rows_with_duplicates = [
        row for row in rows for _ in range(rng.choice((1, 1, 1, 1, 2, 5)))
    ]
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _random_timestamp(rng: Random) -> datetime:
    return (
        at(rng.choice(BASE_TIMESTAMPS)) + rng.choice(TIMESTAMP_OFFSET_SECONDS) * SECOND
    )


def _random_record(
    rng: Random, event_time: datetime, num_edge_case_fields: int
) -> dict:
    tz = timezone(rng.choice((0, 9, -5, 5.5)) * HOUR)
    record = {
        "ip": rng.choice(ADDRESSES[:2]),
        "timestamp": event_time.astimezone(tz).isoformat(),
        "status": rng.choice(STATUSES),
        "bytes": rng.choice(SIZES),
        "host": rng.choice(HOSTS),
    }
    for name in rng.sample(sorted(VALID_RECORD), num_edge_case_fields):
        record[name] = rng.choice((None, *EDGE_CASE_VALUES.get(name, ())))
    return VALID_RECORD | record


def _generate_log_messages(rng: Random) -> Iterator[tuple]:
    event_times = [_random_timestamp(rng) for _ in range(900)]
    messages = [
        (ts, payload(**_random_record(rng, ts, rng.choice((0, 0, 1, 2)))))
        for ts in event_times
    ]
    messages += messages[:50] + [
        (event_times[0], text) for text in (*MALFORMED, *EDGE_CASE_PAYLOADS) * 2
    ]
    for row_id, (event_time, text) in enumerate(messages, -5):
        arrived_at = event_time + rng.choice(ARRIVAL_LAG_SECONDS) * SECOND
        yield row_id, rng.randrange(3), arrived_at, rng.choice((None, "", "key")), text


def _generate_dead_letters(rng: Random) -> Iterator[tuple]:
    payloads = [
        payload(**_random_record(rng, _random_timestamp(rng), 2)) for _ in range(60)
    ]
    payloads += [*MALFORMED, payload(bytes="-", user_agent=None, ip="::ffff:10.0.0.1")]
    topics = ("HTTPCODE_VALIDATOR_FAILED", "BYTES_VALIDATOR_FAILED", "OTHER")
    for row_id in range(400):
        key = rng.choice((None, "key"))
        yield row_id, rng.choice(topics), _random_timestamp(rng), key, rng.choice(
            payloads
        )


def _generate_text_log(rng: Random) -> Iterator[tuple]:
    field_names = (
        "timestamp",
        "host",
        "ip",
        "method",
        "path",
        "status",
        "bytes",
        "user_agent",
    )
    for row_id in range(700):
        record = _random_record(rng, _random_timestamp(rng), rng.randrange(4))
        yield row_id, *(
            None if record[name] is None else str(record[name]) for name in field_names
        )


def _generate_access_log(rng: Random) -> Iterator[tuple]:
    midnight = at("2025-03-01T00:00")
    baseline_requests = [
        (
            _random_timestamp(rng),
            rng.choice(ADDRESSES),
            rng.choice(PATHS),
            rng.choice(STATUSES),
        )
        for _ in range(1200)
    ]
    distinct_ip_requests = [
        (
            _random_timestamp(rng),
            f"10.{rng.randrange(12)}.{rng.randrange(3)}.{octet}",
            "/",
            200,
        )
        for octet in range(250)
    ]
    burst_requests = [
        (midnight + rng.randrange(-50, 50) * SECOND, "192.0.2.9", "/", 200)
        for _ in range(170)
    ]
    scanner_requests = [
        (midnight, f"198.51.100.{scanner}", path, 404)
        for scanner in (*range(7, 13), 20, 21, 30)
        for path in (f"/probe{scanner}", f"/probe{scanner + 1}?x", "/common") * 4
    ]
    requests = [
        *baseline_requests,
        *distinct_ip_requests,
        *burst_requests,
        *scanner_requests,
    ]
    for row_id, (event_time, ip, path, status) in zip(
        rng.sample(range(-9, 9999), 9999), requests
    ):
        host = rng.choice(HOSTS[:2] * 9 + HOSTS)
        method = rng.choice(("GET", "get", ""))
        fields = [
            event_time,
            host,
            ip,
            method,
            path,
            status,
            rng.choice(SIZES),
            rng.choice(AGENTS),
        ]
        if rng.random() < 0.05:
            field_index, value = rng.choice(
                ((rng.randrange(8), None), (2, "::1"), (5, -1), (6, 2**31))
            )
            fields[field_index] = value
        yield row_id, event_time + rng.choice(ARRIVAL_LAG_SECONDS) * SECOND, *fields


def _generate_feed(rng: Random, with_status: bool) -> Iterator[tuple]:
    minute_offsets = (
        0,
        1,
        4,
        5,
        59,
        60,
        120,
        181,
        241,
        1439,
        1440,
        1500,
        *range(300, 400, 5),
    )
    for row_id in rng.sample(range(-9, 9999), 1200):
        label = format_time_label(
            at("2025-03-04T23:00") + rng.choice(minute_offsets) * MINUTE
        )
        yield (
            row_id,
            at("2025-03-06T04:30") + rng.choice(TIMESTAMP_OFFSET_SECONDS) * SECOND,
            rng.choice(INVALID_TIME_LABELS) if rng.random() < 0.05 else label,
            rng.choice((*HOSTS, *HOSTS[:1] * 5, "new.example")),
            *([rng.choice((200, 200, 499, 500))] if with_status else []),
            rng.choice((0, 1, 2, 5, 18, 45, 2**33)),
        )


def _generate_stored_hours(rng: Random) -> Iterator[tuple[str, str, int]]:
    """Yield (time label, host, hour index) tuples, including invalid and non-hour-aligned labels."""
    for host in (*HOSTS, "b.example", "c.example", "d.example"):
        yield rng.choice(INVALID_TIME_LABELS), host, 0
        for hour in range(rng.choice((0, 0, 0, 170)), 210):
            if rng.random() < 0.9 and (host != "null" or not 40 < hour < 100):
                for minute in rng.choice(((0,), (0,), (0,), (0,), (0, 30), (59,))):
                    timestamp = at("2025-02-24T12:00") + hour * HOUR + minute * MINUTE
                    yield format_time_label(timestamp), host, hour


def _generate_status_totals(rng: Random) -> Iterator[tuple]:
    for label, host, hour in _generate_stored_hours(rng):
        if host == "":
            yield label, host, 200, 0
            continue
        httpcode = rng.choice((200, 304, 404, 0, 600))
        yield label, host, httpcode, rng.choice((18, 19, 19, 20, 19, 90))
        if (hour + 7 * len(host)) % 40 < 3:
            yield label, host, 503, rng.choice((1, 5, 5, 5, 5, 5))


def _generate_byte_totals(rng: Random) -> Iterator[tuple]:
    for label, host, _ in _generate_stored_hours(rng):
        yield label, host, 0 if len(host) < 2 else int(rng.paretovariate(0.9) * 2**30)
    yield "202401010000", "long-gone.example", 0
    yield "202406010000", "long-gone.example", 5
    for hour in range(10):
        yield format_time_label(
            at("2025-03-01T00:00") + hour * HOUR
        ), "borderline.example", 7 + (hour == 3)


def _generate_avro_messages(rng: Random) -> Iterator[tuple]:
    labels = (
        "202503050000",
        "202503050900",
        "202503050905",
        "202503060800",
        INVALID_TIME_LABELS[1],
    )
    grains = ("5M", "1H", "1D")
    topics = [
        f"T_JOB_{grain}_{metric}"
        for grain in grains
        for metric in ("HTTPCODE", "BYTES")
    ]
    for row_id in rng.sample(range(-9, 9999), 900):
        label = rng.choice(labels)
        host = rng.choice(("a", "a_200", "", "가" * 50))
        httpcode = rng.choice((None, None, 200, -(2**31)))
        fields = (2, label, host) if httpcode is None else (1, label, host, httpcode)
        message = wire.encode(*fields, rng.choice((0, -1, 63, 64, 2**31, 2**58)))
        byte_offset = rng.randrange(len(message))
        mutated = message[:byte_offset] + rng.randbytes(1) + message[byte_offset + 1 :]
        corrupted = rng.choice(
            (None, message[:byte_offset], message + b"\0", mutated, mutated)
        )
        key = rng.choice(
            (None, "wrong", *[wire.build_message_key(label, host, httpcode)] * 8)
        )
        topic = rng.choice((*topics, "OTHER"))
        yield row_id, topic, _random_timestamp(rng), key, (
            corrupted if rng.random() < 0.3 else message
        )
