"""Decoding payloads and messages, encoding messages, and loading landed files."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import ticks
from tickcast.sources.messages import decode_messages, decode_payloads, drop_resent, \
    encode_tick_messages
from tickcast.sources.tables import read_table

# Made-up quote API answers for the test, including broken ones.
PAYLOADS = [
    (1, "AAA", '{"c": 48.5, "h": 50.0, "l": 40.0, "o": 41.0, "pc": 50.0}'),
    (2, "AAA", '{"pc":1,"c":"10.5","t":1767607200,"v":300}'),
    (3, "AAA", '{"c": 0, "h": 0, "l": 0, "o": 0, "pc": 0, "t": 0}'),
    (4, "AAA", '{"c": 5.0, "h": null, "o": "x"'),
    (5, "AAA", None),
    (6, "AAA", ""),
    (7, "AAA", "<html>busy</html>"),
    (8, "AAA", '{"h": 3}'),
    (9, "AAA", '{"c": null}'),
    (10, "AAA", '{"c": 7, "h": null, "o": "x", "note": "long"}'),
]


def test_payload_decoding(spark):
    df = spark.createDataFrame([(i, s, dt.datetime(2026, 1, 5), b) for i, s, b in PAYLOADS],
                               "payload_id bigint, symbol string, fetched_at timestamp_ntz, "
                               "body string")
    out = {r.payload_id: r for r in decode_payloads(df).collect()}
    assert out[1].reason is None and out[1].volume == 0.0 and out[1].quote_time is None
    assert out[1].current_price == pytest.approx(48.5)
    assert out[1].prev_close_price == pytest.approx(50.0)
    assert out[2].reason is None and out[2].current_price == 10.5 and out[2].volume == 300.0
    assert out[2].quote_time == dt.datetime(2026, 1, 5, 10, 0)
    assert out[2].open_price == 0.0
    assert out[3].reason == "nonpositive_price"
    assert out[4].reason == "malformed_json"
    assert out[5].reason == "empty_body" and out[6].reason == "empty_body"
    assert out[7].reason == "malformed_json"
    assert out[8].reason == "missing_price" and out[9].reason == "non_numeric_price"
    assert out[10].reason is None and out[10].high_price is None and out[10].open_price is None


def test_message_encoding_round_trip(spark):
    base = dt.datetime(2026, 1, 5, 10, 0, 0, 123456)
    t = ticks(spark, [(1, "AAA", base, 1.25, 1.0, None, 0.5, 1e6),
                      (1, "AAA", base, 1.25, 1.0, None, 0.5, 1e6),
                      (2, "B", dt.datetime(2026, 1, 5), 0.1 + 0.2, None, None, None, None)])
    msgs = encode_tick_messages(t).collect()
    assert sorted(m.tick_id for m in msgs) == [1, 2]
    back = {m.tick_id: json.loads(m.msg_value) for m in msgs}
    assert back[1] == {"timestamp": "2026-01-05T10:00:00.123456", "symbol": "AAA",
                       "current_price": 1.25, "open": 1.0, "high": None, "low": 0.5,
                       "volume": 1e6}
    assert back[2]["current_price"] == 0.1 + 0.2
    assert back[2]["timestamp"] == "2026-01-05T00:00:00.000000"


def test_message_decoding_and_resends(spark):
    # Made-up broker messages for the test, including a resend and broken values.
    good = '{"timestamp": "2026-01-05T10:00:00", "symbol": "AAA", "current_price": 2.5, "open": "NaN", "high": null, "low": 2, "volume": 5}'
    rows = [(1, good), (2, good), (3, '{"symbol": "AAA", "timestamp": "bad", "current_price": 1}'),
            (4, '{"timestamp": "2026-01-05T10:00:00.5", "current_price": 1}'),
            (5, '{"timestamp": "2026-01-05T10:00:00.5", "symbol": "B", "current_price": "NaN"}'),
            (6, '{"timestamp": "2026-01-05T10:00'), (0, good.replace("2.5", "2.75"))]
    df = spark.createDataFrame([(i, v, dt.datetime(2026, 1, 5, 10, 0, i)) for i, v in rows],
                               "message_id bigint, msg_value string, broker_ts timestamp_ntz")
    decoded = decode_messages(df)
    reasons = {r.message_id: r.reason for r in decoded.collect()}
    assert reasons == {1: None, 2: None, 3: "bad_timestamp", 4: "missing_symbol",
                       5: "bad_price", 6: "malformed_json", 0: None}
    kept = sorted(r.message_id for r in drop_resent(decoded).collect())
    assert kept == [0, 1]
    first = [r for r in decoded.collect() if r.message_id == 1][0]
    assert first.open_price is None and first.high_price is None and first.low_price == 2.0


def test_one_payload_key_statistics(spark):
    from tickcast.operators.snapshots import key_statistics

    # A made-up quote API answer for the test.
    body = '{"c": 48.5, "h": 50.0, "l": 40.0, "o": 41.0, "pc": 50.0}'
    df = spark.createDataFrame([(1, "AAA", dt.datetime(2026, 1, 5, 15), body)],
                               "payload_id bigint, symbol string, fetched_at timestamp_ntz, "
                               "body string")
    q = decode_payloads(df).withColumnRenamed("payload_id", "seq")
    assert q.first().volume == 0.0
    s = key_statistics(q, F.lit("2026-01-06 00:00:00").cast("timestamp_ntz")).first()
    assert s.daily_change == pytest.approx(48.5 - 50.0)
    assert s.daily_change_pct == pytest.approx(-1.5 / 50 * 100)
    assert s.pct_from_high == pytest.approx(1.5 / 50 * 100)
    assert s.pct_from_low == pytest.approx(8.5 / 40 * 100)
