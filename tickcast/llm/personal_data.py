"""Personal data: find addresses, numbers and account identifiers in texts.

An Aho-Corasick automaton finds anchors: at-signs, plus signs, digits, URL
schemes and cues such as "iban" or "token". From each anchor a small parser
expands to both sides, within one pass over the text, and validates what it
found. Spans count code points, the end excluded.

Kinds: ``email``; ``ip`` (four parts up to 255); ``card`` (14 to 19 digits that
pass the Luhn check); ``phone`` (a plus sign and 10 to 15 digits); ``account``
(an identifier with digits after a cue) and ``login`` (a URL that carries a user
name). Null and empty texts have no spans; repeated rows get equal results.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tickcast.llm.common import load, prepare_workers

KINDS = ["email", "ip", "card", "phone", "account", "login"]
BASE_KINDS = KINDS[:4]
CUES = ["token", "api_key", "apikey", "secret", "password", "iban", "account", "passport", "ssn"]

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()),
                                  T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ACCOUNT = re.compile(r"[ \t]{0,3}[:=#]?[ \t]{0,3}[\"']?([A-Za-z0-9_-]{8,})")
LOGIN = re.compile(r"[A-Za-z0-9._%+-]+(?::[^\s/@]*)?@[A-Za-z0-9.-]+")


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in ["@", "+", "://", *"0123456789"]:
        found.add_word(sign, (sign, 0))
    for cue in CUES:
        for spelling in (cue, cue.capitalize(), cue.upper()):
            found.add_word(spelling, ("cue", len(spelling)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[::-2])) % 10 == 0


def is_address(match: str) -> bool:
    parts = [part.lstrip("0") for part in match.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def is_card(match: str) -> bool:
    digits = re.sub("[ -]", "", match)
    return 14 <= len(digits) <= 19 and luhn(digits)


def is_phone(match: str) -> bool:
    return 10 <= sum(c.isdigit() for c in match) <= 15


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Spans of one text as ``(kind, start, end)``, by start and then kind."""
    spans: list[tuple[str, int, int]] = []
    done = dict.fromkeys(KINDS, 0)

    def take(kind: str, match: re.Match | None, valid=lambda _: True) -> bool:
        if match:
            done[kind] = match.end()
            if valid(match[0]):
                spans.append((kind, match.start(), match.end()))
        return match is not None

    for at, (sign, width) in anchors().iter(text or ""):
        if sign == "@":
            start = at
            while start > done["email"] and LOCAL.match(text, start - 1):
                start -= 1
            domain = DOMAIN.match(text, at + 1)
            if start < at and domain:
                done["email"] = domain.end()
                spans.append(("email", start, domain.end()))
        elif sign == "+":
            if at >= done["phone"]:
                take("phone", PHONE.match(text, at), is_phone)
        elif sign == "://":
            if at >= done["login"]:
                take("login", LOGIN.match(text, at + 1))
        elif sign == "cue":
            value = ACCOUNT.match(text, at + 1)
            if value and value.start(1) >= done["account"] and DIGITS.search(value[1]):
                if not text[max(at - width, 0)].isalnum() or at < width:
                    done["account"] = value.end(1)
                    spans.append(("account", *value.span(1)))
        else:
            if at >= done["card"]:
                take("card", CARD.match(text, at), is_card)
            if at >= done["ip"] and not take("ip", IP.match(text, at), is_address):
                done["ip"] = DIGITS.match(text, at).end()
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


@F.arrow_udf(SPANS)
def _find(texts: pa.Array) -> pa.Array:
    found = [[dict(zip(("kind", "start", "end"), s)) for s in personal_spans(t.as_py())]
             for t in texts]
    return pa.array(found, to_arrow_type(SPANS))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add ``personal_data``: the spans found in ``text``, by start and then kind."""
    prepare_workers(documents.sparkSession)
    return documents.withColumn("personal_data", _find("text"))


@F.arrow_udf(T.StringType())
def _mask(texts: pa.Array) -> pa.Array:
    masked = []
    for text in texts:
        text, parts, end = text.as_py(), [], 0
        for kind, start, stop in personal_spans(text):
            if start >= end:
                parts += [text[end:start], f"<{kind.upper()}>"]
            end = max(end, stop)
        masked.append("".join([*parts, text[end:]]) if parts else text)
    return pa.array(masked, pa.string())


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with each found span replaced by its kind, such as ``<EMAIL>``.

    Of overlapping spans the first names the mask, which covers them all.
    """
    prepare_workers(documents.sparkSession)
    return documents.withColumn("text", _mask("text"))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: spans per kind, a digest of the base kinds, and all spans as text."""
    found = find_personal_data(load(spark, tables_dir, "documents", "doc_id", "text"))
    found = found.select("doc_id", "personal_data")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("personal_data", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select("doc_id", *[_count(kind) for kind in BASE_KINDS],
                        F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("personal_data")).alias("spans"))


def _count(kind: str) -> Column:
    matching = F.filter("personal_data", lambda s: s["kind"] == kind)
    return F.size(matching).cast("long").alias(f"n_{kind}")
