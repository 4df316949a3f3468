"""The collector's broker messages and the quote API's payloads.

A message is ``(key = symbol, value = UTF-8 JSON)`` with the fields
``timestamp`` (ISO text with six fraction digits), ``symbol``,
``current_price``, ``open``, ``high``, ``low`` and ``volume``. A payload is the
quote API's JSON answer ``{"c", "h", "l", "o", "pc", "t"}`` with an optional
``"v"``. Decoding is written with ``from_json``/``get_json_object``, so it runs
in the JVM for batch and streaming reads alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickcast.sources.tables import unique_ticks

#: Timestamp text of messages: every microsecond digit is kept.
MESSAGE_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
MESSAGE_FIELDS = ["current_price", "open", "high", "low", "volume"]


def encode_tick_messages(ticks: DataFrame) -> DataFrame:
    """One message per ``tick_id``; NULL values are written as JSON null."""
    t = unique_ticks(ticks, ["symbol", "ts", *MESSAGE_FIELDS])
    value = F.to_json(F.struct(F.date_format("ts", MESSAGE_TS_FORMAT).alias("timestamp"),
                               "symbol", *MESSAGE_FIELDS),
                      {"ignoreNullFields": "false"})
    return t.select("tick_id", F.col("symbol").alias("msg_key"), value.alias("msg_value"))


def is_json_object(doc: Column) -> Column:
    """True when ``doc`` parses as a JSON object."""
    keys = F.json_object_keys(doc)
    return keys.isNotNull()


def has_key(doc: Column, field: str) -> Column:
    return F.array_contains(F.json_object_keys(doc), field)


def finite(x: Column) -> Column:
    """NULL for NaN and infinities, else ``x``."""
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(None).cast("double")).otherwise(x)


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """Quote rows and reject reasons from raw quote API answers.

    Accepted: a JSON object whose ``c`` is a number (or numeric text) above 0.
    ``o, h, l, pc, v`` are 0.0 when absent and NULL when null or not numeric;
    ``t`` (epoch seconds) is the quote time, NULL when absent, 0 or not
    numeric. Adds ``reason`` (NULL when accepted).
    """
    body = F.col("body")
    obj = is_json_object(body)
    c = finite(F.get_json_object(body, "$.c").try_cast("double"))

    def field(name: str) -> Column:
        value = finite(F.get_json_object(body, f"$.{name}").try_cast("double"))
        return F.when(has_key(body, name), value).otherwise(F.lit(0.0))

    t = F.get_json_object(body, "$.t").try_cast("double")
    quote_time = F.when(t.isNotNull() & (t != 0) & ~F.isnan(t),
                        F.timestamp_add("MICROSECOND", (t * 1_000_000).cast("long"),
                                        F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))
    reason = (F.when(body.isNull() | (F.trim(body) == ""), F.lit("empty_body"))
              .when(~obj | obj.isNull(), F.lit("malformed_json"))
              .when(~has_key(body, "c"), F.lit("missing_price"))
              .when(c.isNull(), F.lit("non_numeric_price"))
              .when(c <= 0, F.lit("nonpositive_price")))
    return payloads.select(
        "payload_id", "symbol", F.col("fetched_at").alias("ts"), quote_time.alias("quote_time"),
        c.alias("current_price"), field("o").alias("open_price"), field("h").alias("high_price"),
        field("l").alias("low_price"), field("pc").alias("prev_close_price"),
        field("v").alias("volume"), reason.alias("reason"))


PAYLOAD_QUOTE_COLUMNS = ["payload_id", "symbol", "ts", "quote_time", "current_price",
                         "open_price", "high_price", "low_price", "prev_close_price", "volume"]

MESSAGE_SCHEMA = ("timestamp string, symbol string, current_price string, open string, "
                  "high string, low string, volume string, _corrupt string")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Quote rows and reject reasons from broker messages.

    Accepted: the value parses as a JSON object (NaN tokens allowed),
    ``symbol`` is present, ``timestamp`` parses
    (ISO text with or without fraction) and ``current_price`` is a number
    other than NaN. Adds ``reason`` (NULL when accepted).
    """
    value = F.col("msg_value")
    # The JSON reader accepts NaN tokens; text it cannot read lands in _corrupt.
    parsed = F.from_json(value, MESSAGE_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt",
                                                 "mode": "PERMISSIVE"})
    obj = F.startswith(F.ltrim(value), F.lit("{")) & parsed["_corrupt"].isNull()

    def number(name: str) -> Column:
        x = parsed[name].try_cast("double")
        return F.when(~F.isnan(x), x)

    ts = F.regexp_replace(parsed["timestamp"], "T", " ").try_cast("timestamp_ntz")
    price = number("current_price")
    reason = (F.when(value.isNull() | ~F.coalesce(obj, F.lit(False)), F.lit("malformed_json"))
              .when(parsed["symbol"].isNull(), F.lit("missing_symbol"))
              .when(ts.isNull(), F.lit("bad_timestamp"))
              .when(price.isNull(), F.lit("bad_price")))
    return messages.select(
        "message_id", parsed["symbol"].alias("symbol"), ts.alias("ts"),
        price.alias("current_price"), number("open").alias("open_price"),
        number("high").alias("high_price"), number("low").alias("low_price"),
        number("volume").alias("volume"), "broker_ts", "msg_value", reason.alias("reason"))


MESSAGE_QUOTE_COLUMNS = ["message_id", "symbol", "ts", "current_price", "open_price",
                         "high_price", "low_price", "volume", "broker_ts"]


def drop_resent(decoded: DataFrame) -> DataFrame:
    """One accepted message per distinct value: the smallest ``message_id``.

    A map-side combined ``min`` per value, so a value resent many times
    never gathers in one task.
    """
    accepted = decoded.filter(F.col("reason").isNull())
    keep = accepted.groupBy("msg_value").agg(F.min("message_id").alias("message_id"))
    return accepted.join(keep, ["msg_value", "message_id"], "left_semi")
