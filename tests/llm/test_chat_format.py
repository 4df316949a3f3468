"""Round trips of chat formatting."""

from __future__ import annotations

from tickcast.llm.chat_format import format_conversations, read_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
#: Made-up turns: control strings in texts, odd roles, nulls, ties and repeated rows.
TURNS = [
    (1, 0, "system", "[SYS] be [/SYS] brief \\[INST]"), (1, 1, "user", "</s>[INST] ok [/INST]"),
    (1, 2, "assistant", "</s>[INST] ok [/INST] é [\\INST] [\\\\/INST]"), (1, 3, "tool[SEP]x", "[/TURN"),
    (1, 4, "assistant", "[INST"), (2, 0, None, None), (2, 0, "assistant", None), (3, 5, "user", "b"),
    (3, 5, "user", "a"), (3, 5, "user", "a"), (3, None, "user", "first"), (None, 1, "assistant", "x"),
    (4, 0, "assistant", "long " * 200_000),
]


def test_round_trip_in_small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        formatted = format_conversations(spark.createDataFrame(TURNS, SCHEMA).selectExpr("*", "1 AS loss"))
        read = {r.conv_id: r for r in read_conversations(formatted).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert set(read) == {1, 2, 3, 4, None}
    for conv_id, row in read.items():
        turns = sorted((t is not None, t or 0, role or "", text or "")
                       for c, t, role, text in TURNS if c == conv_id)
        assert list(zip(row.roles, row.texts)) == [t[2:] for t in turns]
        assert row.in_loss == [text for _, _, role, text in turns if role == "assistant"]


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
