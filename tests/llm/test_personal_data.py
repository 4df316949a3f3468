"""Personal data spans against plain regular expressions."""

from __future__ import annotations

import random
import re

from tests.llm.helpers import documents
from tickcast.llm.personal_data import (BASE_KINDS, find_personal_data, is_address, is_card, is_phone,
                                        mask_personal_data, personal_spans)

PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_address),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", is_phone),
}
#: Made-up fragments that meet in odd ways.
FRAGMENTS = ["1", "4", "0", "12", "255", ".", ".", "@", "@", "a", "b-", "+", "+1", " ", "(", ")", "-", "é",
             "4444 3333 2222 1111", ".com", "1.2.3.4"]


def plain_spans(text):
    found = [(m.start(), k, m.end(), kind) for k, (kind, (pattern, valid)) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text) if valid(m[0])]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_base_kinds_match_plain_patterns():
    rng = random.Random(3)
    for _ in range(20000):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 16)))
        assert [s for s in personal_spans(text) if s[0] in BASE_KINDS] == plain_spans(text)


def test_cues_and_long_texts():
    # Made-up credentials.
    assert personal_spans('Token = "abc12345x"') == [("account", 9, 18)]
    assert personal_spans("ftp://ann:pw@host.example/")[0] == ("login", 6, 25)
    assert personal_spans("a token of thanks, nothing more") == []
    assert personal_spans("1" * 300_000 + "@" * 300_000) == []


def test_tables_with_nulls_and_masks(spark):
    table = documents(spark, {1: None, 2: "", 3: "é a@b.cd, +1 (555) 555-0100", 4: "plain"})
    table = table.selectExpr("*", "1 AS personal_data")
    found = {r.doc_id: len(r.personal_data) for r in find_personal_data(table).collect()}
    assert found == {1: 0, 2: 0, 3: 2, 4: 0}
    masked = mask_personal_data(table)
    assert masked.columns == table.columns
    assert {r.doc_id: r.text for r in masked.collect()} == {
        1: None, 2: "", 3: "é <EMAIL>, <PHONE>", 4: "plain"}
    assert find_personal_data(table.limit(0)).count() == 0
