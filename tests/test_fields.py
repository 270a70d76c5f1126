"""Parsing of single log lines, including malformed ones.

All lines here are invented for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hostlens.operators import parse, validation
from tests.conftest import deliveries

H = "a.example.de"
T = "02/Jul/1995:03:31:00 -0400"

# line, host, ts_text, request, status, bytes, day, hour
CASES = [
    (f'{H} - - [{T}] "GET /x HTTP/1.0" 302 -', H, T, "GET /x HTTP/1.0", 302, None, 2, 3),
    (H, "", "", "", None, None, None, None),
    ("", "", "", "", None, None, None, None),
    (None, "", "", "", None, None, None, None),
    (f'{H} - bob [{T}] "GET /x HTTP/1.0" 200 5', "", "", "GET /x HTTP/1.0", 200, 5, None, None),
    (f'{H} - - [{T}] "GET /a"b HTTP/1.0" 404 -', H, T, "b HTTP/1.0", 404, None, 2, 3),
    (f'{H} - - [{T}] "GET /a[1] HTTP/1.0" 200 5', H, f'{T}] "GET /a[1', "GET /a[1] HTTP/1.0", 200, 5, 2, 3),
    (f'{H} - - [{T}] "GET /x HTTP/1.0" - -', f'{H} - - [{T}] "GET /x HTTP/1.0"', T, "GET /x HTTP/1.0", None, None, 2, 3),
    (f'{H} - - [{T}] "GET /x HTTP/1.0" 200 3000000000', H, T, "GET /x HTTP/1.0", 200, None, 2, 3),
    (f'{H} - - [{T}] "GET /x HTTP/1.0" 200 5 ', H, T, "GET /x HTTP/1.0", 5, None, 2, 3),
    (f'{H} - - [{T}] "GET /x HTTP/1.0" 200 12.5', H, T, "GET /x HTTP/1.0", 200, 12, 2, 3),
    (f'{H} - - [{T}] "GET /x HTTP/1.0" +12 -5', H, T, "GET /x HTTP/1.0", 12, -5, 2, 3),
    (f'A.EXAMPLE.DE - - [{T}] "GET /x HTTP/1.0" 200 5', "A.EXAMPLE.DE", T, "GET /x HTTP/1.0", 200, 5, 2, 3),
    (f'{H} - - [01/Jul/2025:22:30:00 -0400] "GET /x" 200 5', H, "01/Jul/2025:22:30:00 -0400", "GET /x", 200, 5, 1, 22),
    (f'{H} - - [bad] "GET /x HTTP/1.0" 200 5', H, "bad", "GET /x HTTP/1.0", 200, 5, None, None),
    (f'{H} - - [-] "GET /x HTTP/1.0" 200 5', H, "-", "GET /x HTTP/1.0", 200, 5, None, None),
    (f'{H} - - [00/Jan/0000:00:00:00 +0000] "GET / HTTP/1.0" 200 5', H, "00/Jan/0000:00:00:00 +0000", "GET / HTTP/1.0", 200, 5, 0, 0),
    (f'{H}  - - [{T}] "GET /x HTTP/1.0" 200 5', H + " ", T, "GET /x HTTP/1.0", 200, 5, 2, 3),
    (f'{H} - - [{T}] "GET /ü?q=é HTTP/1.0" 200 5', H, T, "GET /ü?q=é HTTP/1.0", 200, 5, 2, 3),
    (f'{H} - - [{T}] "GET /x HTTP/1.0" 200 5\r', H, T, "GET /x HTTP/1.0", 200, None, 2, 3),
]


def _parse(spark, lines):
    return parse.parse_log(deliveries(spark, lines)).orderBy("line_no").collect()


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_fields_of_edge_lines(spark, ansi, zone):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = _parse(spark, [c[0] for c in CASES])
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(rows) == len(CASES)
    for row, case in zip(rows, CASES):
        got = (row.host, row.ts_text, row.request, row.status, row.bytes, row.day_of_month, row.hour_of_day)
        assert got == case[1:], case[0]


def test_long_request_is_kept_whole(spark):
    request = "GET /" + "x" * 8000 + " HTTP/1.0"
    row = _parse(spark, [f'{H} - - [{T}] "{request}" 200 5'])[0]
    assert row.request == request


def test_latest_delivery_wins_and_repeats_collapse(spark):
    import datetime as dt

    early, late = dt.datetime(2025, 7, 1), dt.datetime(2025, 7, 2)
    rows = [
        (1, 1, f'{H} - - [{T}] "GET /x HTTP/1.0" 200 5', early),
        (1, 1, f'{H} - - [{T}] "GET /x HTTP/1.0" 200 5', early),
        (1, 2, "b.example.de - - [02/Jul", early),  # cut short by an early delivery
        (1, 2, f'b.example.ca - - [{T}] "GET /y HTTP/1.0" 200 7', late),
        (1, 3, None, late),
    ]
    df = spark.createDataFrame(rows, "file_id bigint, line_no bigint, value string, received_at timestamp")
    got = {(r.line_no, r.host, r.bytes) for r in parse.parse_log(df).collect()}
    assert got == {(1, H, 5), (2, "b.example.ca", 7), (3, "", None)}


REASONS = [
    (f'{H} - - [{T}] "GET /x HTTP/1.0" 200 5', None),
    (f'{H} - - [{T}] "GET /x" 304 -', None),
    (f'{H} - - [31/Jun/2025:10:00:00 -0400] "GET /x HTTP/1.0" 200 5', "bad_time"),
    (f'{H} - - [29/Feb/2023:10:00:00 -0400] "GET /x HTTP/1.0" 200 5', "bad_time"),
    (f'{H} - - [29/Feb/2024:10:00:00 -0400] "GET /x HTTP/1.0" 200 5', None),
    (f'{H} - - [01/Jul/2025:24:00:00 -0400] "GET /x HTTP/1.0" 200 5', "bad_time"),
    (f'{H} - - [01/jul/2025:10:00:00 -0400] "GET /x HTTP/1.0" 200 5', "malformed"),
    (f'{H} - - [{T}] "GET /a"b HTTP/1.0" 200 5', "malformed"),
    (f'{H} - - [{T}] "" 200 5', "malformed"),
    (f'{H} - - [{T}] "GET /x HTTP/1.0" - -', "malformed"),
    (f'{H} - - [{T}] "GET /x HTTP/1.0" 200 5 ', "malformed"),
    (f'{H} - - [{T}] "GET /x HTTP/1.0" 200 12.5', "malformed"),
    (f'{H}  - - [{T}] "GET /x HTTP/1.0" 200 5', "malformed"),
    (H, "malformed"),
    ("", "empty"),
    (None, "null"),
]


def test_malformed_reasons(spark):
    df = deliveries(spark, [r[0] for r in REASONS])
    got = {r.line_no: r.reason for r in validation.malformed_lines(df).collect()}
    for i, (line, reason) in enumerate(REASONS, start=1):
        assert got.get(i) == reason, line


def test_number_rule(spark):
    from hostlens.functions.fields import lenient_int

    pieces = ["12", "+7", "-3", "0007", "12.5", "12.", ".5", "-", "", "1e3", "2147483647", "2147483648", " 1", None]
    expected = [12, 7, -3, 7, 12, None, None, None, None, None, 2147483647, None, None, None]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(pieces)], "i int, p string")
    got = [r.v for r in df.select("i", lenient_int(F.col("p")).alias("v")).orderBy("i").collect()]
    assert got == expected
